"""Near-duplicate embeddings through an inverted multi-index.

Two independent codebooks, one per half of the vectors, form a grid of cells.
Every vector is filed in its nearest cell and visits the cells nearest to it,
in order of the summed distances; how many it visits is measured on sample
vectors compared with the whole table.  Cosines in double precision decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from journalstate.llm.components import connected_components, smallest_labels, staged
from journalstate.llm.near_text import _whole_groups

LEAST_COSINE = 0.9
# Vectors that a cell holds on average, and rows compared at once in a task.
CELL_ROWS = 512
BLOCK = 1024
# Bounds of what the driver sees: vectors the codebooks are fitted on, and
# vectors whose links are searched in full to set the number of visits.
CODEBOOK_SAMPLE = 16_384
PROBE_SAMPLE = 512
# Share of its links that a probe finds on average.
TARGET_RECALL = 0.999


def fit_codebook(points: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """``codes`` centres of ``points`` by k-means from a fixed start."""
    centres = points[np.random.default_rng(5).permutation(len(points))[:codes]].copy()
    for _ in range(rounds):
        near = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        count = np.bincount(near, minlength=codes)
        total = np.zeros_like(centres)
        np.add.at(total, near, points)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """``rows`` scaled to length 1 in double precision."""
    rows = rows / np.abs(rows).max(1, keepdims=True).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class MultiIndex:
    """Cells of a product grid and the order in which a vector visits them."""

    def __init__(self, width: int, first: np.ndarray, second: np.ndarray):
        self.width, self.books = width, (first, second)

    def units(self, vectors) -> np.ndarray:
        """Unit vectors in double precision, filled up with zeros to the grid's width."""
        out = np.zeros((len(vectors), self.width))
        for row, vector in zip(out, vectors):
            row[: len(vector)] = vector
        return unit_rows(out)

    def visits(self, units: np.ndarray, cells: int) -> np.ndarray:
        """The ``cells`` nearest cells of each vector, nearest first.

        With both halves' codes sorted by distance, the pair at places (i, j)
        comes after at least (i+1)(j+1)-1 others, so only pairs with
        (i+1)(j+1) <= cells can be among the first.
        """
        half = self.width // 2
        places, near = [], []
        for book, part in zip(self.books, (units[:, :half], units[:, half:])):
            distance = (book**2).sum(1) - 2 * part @ book.T
            order = np.argsort(distance, axis=1, kind="stable")
            places.append(order)
            near.append(np.take_along_axis(distance, order, 1))
        codes = len(self.books[0]), len(self.books[1])
        cells = min(cells, codes[0] * codes[1])
        i, j = np.indices((min(codes[0], cells), min(codes[1], cells))).reshape(2, -1)
        some = (i + 1) * (j + 1) <= cells
        i, j = i[some], j[some]
        first = np.argsort(near[0][:, i] + near[1][:, j], axis=1, kind="stable")[:, :cells]
        return np.take_along_axis(places[0][:, i] * codes[1] + places[1][:, j], first, 1)

    def places(self, probe: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """The place, from 1, at which a vector visits each of ``cells``."""
        half = self.width // 2
        near = [(book**2).sum(1) - 2 * book @ part for book, part in zip(self.books, (probe[:half], probe[half:]))]
        distance = np.add.outer(*near).ravel()
        return np.searchsorted(np.sort(distance), distance[cells], "right")


def _fit(nodes: DataFrame, count: int) -> tuple[MultiIndex, int]:
    """The index and the number of cells to visit, both from bounded samples."""
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(CODEBOOK_SAMPLE).toPandas()
    width = int(nodes.agg(F.max(F.size("embedding"))).first()[0])
    width += width % 2
    codes = max(1, min(round((count / CELL_ROWS) ** 0.5), len(sample) // 8))
    index = MultiIndex(width, np.zeros((1, width // 2)), np.zeros((1, width // 2)))
    units = index.units(sample["embedding"])
    index = MultiIndex(width, *(fit_codebook(half, codes) for half in np.split(units, 2, axis=1)))
    if codes == 1:
        return index, 1
    probes, names = units[:PROBE_SAMPLE], sample["node"].to_numpy()[:PROBE_SAMPLE]

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), BLOCK):
                some = frame.iloc[first : first + BLOCK]
                rows = index.units(some["embedding"])
                probe, row = np.nonzero((probes @ rows.T >= LEAST_COSINE) & (names[:, None] != some["node"].to_numpy()))
                pairs, links = np.unique(probe * codes**2 + index.visits(rows, 1)[row, 0], return_counts=True)
                yield pd.DataFrame({"probe": pairs // codes**2, "cell": pairs % codes**2, "links": links})

    def placed(frame: pd.DataFrame) -> pd.DataFrame:
        place = index.places(probes[frame["probe"].iloc[0]], frame["cell"].to_numpy())
        return pd.DataFrame({"place": place, "share": frame["links"] / frame["links"].sum()})

    # Every probe with links counts the same, however large its group is.
    found = nodes.select("node", "embedding").mapInPandas(linked, "probe long, cell long, links long")
    found = found.groupBy("probe", "cell").agg(F.sum("links").alias("links"))
    found = found.groupBy("probe").applyInPandas(placed, "place long, share double")
    at = found.groupBy("place").agg(F.sum("share").alias("share")).toPandas()
    if at.empty:
        at = _places_at_threshold(index, probes)
    return index, least_visits(at["place"].to_numpy(), at["share"].to_numpy()) + 1


def least_visits(place: np.ndarray, share: np.ndarray) -> int:
    """The first place up to which the shares reach TARGET_RECALL of their sum."""
    order = np.argsort(place, kind="stable")
    reached = np.cumsum(share[order])
    return int(place[order][np.searchsorted(reached, TARGET_RECALL * reached[-1])])


def _places_at_threshold(index: MultiIndex, probes: np.ndarray) -> pd.DataFrame:
    """For probes without links: places of random vectors that would just be linked with them."""
    aside = np.random.default_rng(7).normal(size=probes.shape)
    aside -= (aside * probes).sum(1, keepdims=True) * probes
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    cells = index.visits(LEAST_COSINE * probes + (1 - LEAST_COSINE**2) ** 0.5 * aside, 1)
    return pd.DataFrame({"place": [index.places(p, c)[0] for p, c in zip(probes, cells)], "share": 1.0})


def _compared(frames: Iterator[pd.DataFrame], stored: type) -> Iterator[pd.DataFrame]:
    """Visitors against the residents of their part: links counted, groups tied to their smallest row."""

    def units(packed: pd.Series) -> np.ndarray:
        return unit_rows(np.frombuffer(b"".join(packed), stored).reshape(len(packed), -1))

    for frame in _whole_groups(frames, "part"):
        part, node, home = frame["part"].to_numpy(), frame["node"].to_numpy(), frame["home"].to_numpy()
        copies = frame["copies"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
        for first, end in zip(cuts[:-1], cuts[1:]):
            visitor = first + np.flatnonzero(~home[first:end])
            resident = first + np.flatnonzero(home[first:end])
            if not len(visitor) or not len(resident):
                continue
            left, right = (units(frame["vector"].iloc[x]) for x in (visitor, resident))
            linked = (left @ right.T >= LEAST_COSINE) & (node[visitor][:, None] != node[resident][None, :])
            count = linked @ copies[resident]
            a, b = np.nonzero(linked)
            names, place = np.unique(np.concatenate([node[visitor], node[resident]]), return_inverse=True)
            label = smallest_labels(len(names), place[: len(visitor)][a], place[len(visitor) :][b])
            tied = np.flatnonzero(label != np.arange(len(names)))
            some = count > 0
            yield pd.DataFrame(
                {
                    "a": np.concatenate([node[visitor][some], names[tied]]),
                    "b": np.concatenate([node[visitor][some], names[label[tied]]]),
                    "links": np.concatenate([count[some], np.zeros(len(tied), np.int64)]),
                }
            )


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Per vector of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Two vectors are linked when their cosine is at least 0.9.  ``n_links``
    counts a vector's links, ``component_id`` is the smallest vec_id it
    reaches, and ``kept`` marks that vector.  Equal vectors are compared once
    and counted as often as they occur.

    Vectors that are null, empty or zero, or hold null or non-finite values,
    link with nothing, and so do vectors of different lengths.  Rows without a
    vec_id are kept and link with nothing; their component is null.  An empty
    table gives an empty result; further columns are ignored.
    """
    sound = F.expr(
        "embedding IS NOT NULL AND vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND "
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).select(
        "vec_id", "embedding", F.coalesce(sound, F.lit(False)).alias("sound")
    )
    prints = {"print_a": F.xxhash64("embedding"), "print_b": F.xxhash64(F.lit(1), "embedding")}
    rows = rows.withColumns(prints)
    classes = rows.where("sound").groupBy(*prints).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = staged(classes, "vector-classes")
    nodes = (
        rows.where("sound").join(classes.withColumnRenamed("node", "vec_id"), [*prints, "vec_id"])
        .select(F.col("vec_id").alias("node"), "embedding", "copies")
        .dropDuplicates(["node", "embedding"])
    )
    nodes = staged(nodes, "vectors")
    count = nodes.count()
    if count:
        single = isinstance(getattr(vectors.schema["embedding"].dataType, "elementType", None), T.FloatType)
        found = _linked(nodes, *_fit(nodes, count), np.float32 if single else np.float64)
    else:
        found = classes.selectExpr("node AS a", "node AS b", "0L AS links").limit(0)
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("a <> b").select("a", "b"))
    known = (
        classes.join(links, "node", "left")
        .join(groups, "node", "left")
        .select(
            *prints,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return (
        rows.select("vec_id", *[F.when(F.col("sound"), F.col(c)).alias(c) for c in prints])
        .join(known, [*prints], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))
    )


def _linked(nodes: DataFrame, index: MultiIndex, visits: int, stored: type) -> DataFrame:
    """(a, b, links) of every visit: links counted per vector, and ties between linked ones.

    Vectors travel as the bytes of their ``stored`` type, which holds them exactly.
    """

    def filed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), BLOCK):
                some = frame.iloc[first : first + BLOCK]
                units = index.units(some["embedding"])
                yield pd.DataFrame(
                    {
                        "node": some["node"],
                        "copies": some["copies"],
                        "length": some["embedding"].map(len),
                        "vector": [np.asarray(v, stored).tobytes() for v in some["embedding"]],
                        "cells": list(index.visits(units, visits)),
                    }
                )

    placed = nodes.mapInPandas(filed, "node long, copies long, length int, vector binary, cells array<long>")
    placed = staged(placed, "visits")
    own = ["node", "copies", "vector"]
    visitors = placed.select(*own, "length", F.explode("cells").alias("cell"), F.lit(False).alias("home"))
    residents = placed.select(*own, "length", F.col("cells")[0].alias("cell"), F.lit(True).alias("home"))
    # Blocks of a cell's visitors meet blocks of its residents, each pair of blocks in one part.
    cells = visitors.select("length", "cell", "home").union(residents.select("length", "cell", "home"))
    blocks = lambda home: F.ceil(F.count_if(F.col("home") == home) / BLOCK).cast("int")
    cells = cells.groupBy("length", "cell").agg(blocks(False).alias("v"), blocks(True).alias("r")).where("r > 0")

    def dealt(rows: DataFrame, by: str, over: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64("node"), F.col(by)).cast("int")
        return (
            rows.join(cells, ["length", "cell"])
            .withColumn(by + "_block", own_block)
            .withColumn(over + "_block", F.explode(F.sequence(F.lit(0), F.col(over) - 1)))
            .select(F.xxhash64("length", "cell", "v_block", "r_block").alias("part"), "home", *own)
        )

    parts = dealt(visitors, "v", "r").unionByName(dealt(residents, "r", "v"))
    found = parts.repartition("part").sortWithinPartitions("part").mapInPandas(
        partial(_compared, stored=stored), "a long, b long, links long"
    )
    return staged(found, "vector-links")
