"""Near-duplicate documents by compressed min-hash registers.

Each document's set of five-word shingles is summarised in registers: the top
bits of a shingle's hash choose a register, which keeps the smallest remaining
hash as a leading-zero count plus a few mantissa bits.  Bands of registers
propose candidates, the registers' agreement (corrected for chance
collisions) discards the unlike ones, and full sets decide every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from journalstate.llm.components import connected_components, smallest_labels, staged
from journalstate.llm.words import Words, mix, shingle_sets, text_slices
from journalstate.operators.common import broadcast_bounded

SHINGLE_WORDS = 5
REGISTER_BITS = 7
REGISTERS = 1 << REGISTER_BITS
MANTISSA_BITS = 10
BAND_REGISTERS = 4
# Estimated similarity below which a pair of documents can't reach the link
# threshold of 0.75: four standard errors of 128 registers.
LEAST_ESTIMATE = 0.6
# Documents compared at once in one task.
BLOCK = 256


def registers(rows: int, row: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    """Register values (rows x REGISTERS) from distinct shingles sorted by row and hash.

    A register no shingle fell into copies the first filled one in an order
    fixed per register, so that short documents stay comparable.
    """
    index = (shingle >> np.uint64(64 - REGISTER_BITS)).astype(np.int64)
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (index[1:] != index[:-1])
    rest = ((shingle[first] >> np.uint64(4)) & np.uint64((1 << 53) - 1)).astype(np.int64)
    length = np.frexp(rest.astype(np.float64))[1].astype(np.int64)
    mantissa = ((rest << (53 - length)) >> (52 - MANTISSA_BITS)) & ((1 << MANTISSA_BITS) - 1)
    out = np.full((rows, REGISTERS), -1, np.int64)
    out[row[first], index[first]] = ((53 - length) << MANTISSA_BITS) | mantissa
    donors = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=1)
    sparse = np.flatnonzero((out < 0).any(1) & (out >= 0).any(1))
    for part in np.array_split(sparse, len(sparse) // 256 + 1):
        donor = donors[np.arange(REGISTERS), (out[part] >= 0)[:, donors].argmax(2)]
        out[part] = np.where(out[part] >= 0, out[part], np.take_along_axis(out[part], donor, 1))
    return out.astype(np.uint16)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column("text")):
            row, shingle = shingle_sets(Words(data, offsets), SHINGLE_WORDS)
            size = np.bincount(row, minlength=end - first)
            prints = []
            for seed in (1, 2):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingle + np.uint64(seed)), dtype=np.uint64)])
                last = np.cumsum(size)
                prints.append((total[last] - total[last - size]).view(np.int64))
            packed = registers(end - first, row, shingle)
            wide = packed.astype(np.uint64).reshape(end - first, -1, BAND_REGISTERS)
            key = np.zeros(wide.shape[:2], np.uint64)
            for k in range(BAND_REGISTERS):
                key = (key << np.uint64(16)) | wide[:, :, k]
            key = mix(key + mix(np.arange(1, key.shape[1] + 1, dtype=np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, end - first).cast(pa.int64()),
                    pa.array(size.astype(np.int64)),
                    pa.array(prints[0]),
                    pa.array(prints[1]),
                    pa.FixedSizeListArray.from_arrays(pa.array(key.view(np.int64).ravel()), key.shape[1]).cast(
                        pa.list_(pa.int64())
                    ),
                    pa.array([x.tobytes() for x in packed], pa.binary()),
                ],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands", "registers"],
            )


def sketch_documents(docs: DataFrame) -> DataFrame:
    """One sketch per document: set size, two fingerprints of the set, band keys and registers."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _sketches,
        "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, registers binary",
    )


def _whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Frames of a partition sorted by ``key``, cut so that no key is spread over two."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame[key].to_numpy() == frame[key].iloc[-1]
        cut = int(np.argmax(last))
        if cut or (held and held[-1][key].iloc[-1] != frame[key].iloc[-1]):
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = []
        held.append(frame.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _alike(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of one bucket whose registers agree enough, as links to the smallest of each group."""
    for frame in _whole_groups(frames, "part"):
        part, node = frame["part"].to_numpy(), frame["node"].to_numpy()
        values = np.frombuffer(b"".join(frame["registers"]), np.uint16).reshape(len(frame), REGISTERS)
        a, b = [], []
        for step in range(1, len(frame)):
            near = np.flatnonzero(part[step:] == part[:-step])
            if not len(near):
                break
            for some in np.array_split(near, len(near) // 20_000 + 1):
                agree = (values[some] == values[some + step]).mean(1)
                chance = 2.0**-MANTISSA_BITS / 3
                some = some[(agree - chance) / (1 - chance) >= LEAST_ESTIMATE]
                a.append(some)
                b.append(some + step)
        if a:
            label = smallest_labels(len(frame), np.concatenate(a), np.concatenate(b))
            tied = label != np.arange(len(frame))
            yield pd.DataFrame({"a": node[tied], "b": node[label[tied]]})


def likely_groups(nodes: DataFrame) -> DataFrame:
    """(node, component): documents that may be linked, directly or through others.

    Two documents with a similarity of 0.75 share one of the 32 bands in all
    but 5 of a million cases.  Buckets with the same members are looked at
    once.  A bucket with more than BLOCK members is dealt over several tasks,
    and its groups are taken as one: that only widens what is verified.
    """
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"), F.min("node").alias("least")
    )
    shared = shared.where("n > 1").groupBy("n", "members", "least").agg(F.min("bucket").alias("bucket"))
    shared = broadcast_bounded(staged(shared, "buckets"))
    tasks = F.ceil(F.col("n") / F.lit(BLOCK))
    members = (
        banded.join(shared, "bucket")
        .withColumn("part", F.xxhash64("bucket", F.pmod(F.xxhash64("node", "bucket"), tasks)))
        .join(nodes.select("node", "registers"), "node")
        .select("part", "node", "registers")
    )
    alike = members.repartition("part").sortWithinPartitions("part").mapInPandas(_alike, "a long, b long")
    crowded = banded.join(shared.where(F.col("n") > BLOCK), "bucket").select(F.col("node").alias("a"), F.col("least").alias("b"))
    return connected_components(alike.union(crowded))


def _verified(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links found on full shingle sets within each part, as links to the smallest of each group."""
    for frame in _whole_groups(frames, "part"):
        row, shingle = [], []
        for first, _, data, offsets in text_slices(pa.array(frame["text"], pa.large_string())):
            r, s = shingle_sets(Words(data, offsets), SHINGLE_WORDS)
            row.append(r + first)
            shingle.append(s)
        row, shingle = np.concatenate(row), np.concatenate(shingle)
        ends = np.searchsorted(row, np.arange(len(frame) + 1))
        part, node = frame["part"].to_numpy(), frame["node"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
        a, b = [], []
        for first, end in zip(cuts[:-1], cuts[1:]):
            own = slice(ends[first], ends[end])
            x, y = linked_sets(end - first, row[own] - first, shingle[own])
            a.append(x + first)
            b.append(y + first)
        label = smallest_labels(len(frame), np.concatenate(a), np.concatenate(b))
        tied = label != np.arange(len(frame))
        yield pd.DataFrame({"a": node[tied], "b": node[label[tied]]})


def linked_sets(n: int, row: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the n sets (row, item) with 100 * intersection >= 75 * union."""
    size = np.bincount(row, minlength=n)
    order = np.argsort(item, kind="stable")
    row, item = row[order], item[order]
    new = np.concatenate([[True], item[1:] != item[:-1]]) if len(item) else np.zeros(0, bool)
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1 if len(item) else new
    row, column = row[common], column[common]
    both = np.zeros((n, n), np.float32)
    if len(column):
        column = np.cumsum(np.concatenate([[False], column[1:] != column[:-1]]))
        for low in range(0, int(column[-1]) + 1, 4096):
            some = slice(*np.searchsorted(column, [low, low + 4096]))
            held = np.zeros((n, min(4096, int(column[-1]) + 1 - low)), np.float32)
            held[row[some], column[some] - low] = 1
            both += held @ held.T
    a, b = np.nonzero(np.triu(100 * both >= 75 * (size[:, None] + size[None, :] - both), 1) & (both > 0))
    return a, b


def _links_within(parts: DataFrame) -> DataFrame:
    return parts.repartition("part").sortWithinPartitions("part").mapInPandas(_verified, "a long, b long")


def verified_groups(nodes: DataFrame, texts: DataFrame, likely: DataFrame) -> DataFrame:
    """(node, component) from links that hold on the full sets of ``texts`` (node, text).

    Likely groups of up to BLOCK documents are compared as a whole.  Larger
    ones are dealt twice into random blocks, which joins most of a true group;
    the documents left outside its main part are then compared with every
    member, block by block, so no link between different parts is missed.
    """
    sizes = likely.groupBy("component").agg(F.count("*").alias("n")).where("n > 1")
    # With a bounded list of members, only their texts leave the tasks that read them.
    grouped = staged(likely.join(sizes, "component"), "grouped")
    members = staged(texts.join(broadcast_bounded(grouped), "node"), "likely")
    blocks = F.ceil(F.col("n") / F.lit(BLOCK)).cast("int")
    dealt = members.withColumn("deal", F.explode(F.when(blocks > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    block = F.pmod(F.xxhash64("node", "deal"), blocks)
    links = staged(
        _links_within(dealt.select(F.xxhash64("component", "deal", block).alias("part"), "node", "text")), "linked"
    )
    found = connected_components(links)
    large = members.where(F.col("n") > BLOCK)
    if large.isEmpty():
        return found
    large = large.join(found.withColumnRenamed("component", "joined"), "node", "left").withColumn(
        "joined", F.coalesce("joined", "node")
    )
    joined = large.groupBy("component", "joined").agg(F.count("*").alias("size"))
    main = joined.groupBy("component").agg(F.max_by("joined", F.struct("size", "joined")).alias("main"), F.sum("size").alias("all"), F.max("size").alias("most"))
    large = large.join(main.where("all > most"), "component")
    left_over = F.ceil((F.col("all") - F.col("most")) / F.lit(BLOCK)).cast("int")
    across = large.withColumn("i", F.explode(F.sequence(F.lit(0), left_over - 1))).withColumn("j", F.pmod(F.xxhash64("node"), blocks))
    outside = large.where("joined <> main").withColumn("i", F.pmod(F.xxhash64("node"), left_over)).withColumn("j", F.explode(F.sequence(F.lit(0), blocks - 1)))
    parts = across.unionByName(outside).select(F.xxhash64("component", "i", "j").alias("part"), "node", "text")
    return connected_components(links.union(_links_within(parts.distinct())))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents with the same shingle set are one class, which takes part once,
    under its smallest doc_id.  Classes are linked where the sets' similarity
    is at least 0.75; ``component_id`` is the smallest doc_id reachable and
    ``kept`` marks that document.

    Documents without words (null or blank texts) link with nothing.  Rows
    without a doc_id are kept and link with nothing; their component is null.
    Rows repeating a doc_id count as one document with several texts.  An
    empty table gives an empty result; further columns are ignored.
    """
    sketches = staged(sketch_documents(docs), "sketches")
    same = ["n_shingles", "print_a", "print_b"]
    classes = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("node"))
    classes = staged(classes, "classes")
    nodes = (
        sketches.join(classes.withColumnRenamed("node", "doc_id"), [*same, "doc_id"])
        .dropDuplicates([*same, "doc_id"])
        .select(F.col("doc_id").alias("node"), "bands", "registers")
    )
    nodes = staged(nodes, "class-sketches")
    likely = likely_groups(nodes)
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text"))
    groups = verified_groups(nodes, texts, likely)
    component = classes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    shared_ids = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sketches.select("doc_id", *same)
        .join(component, same, "left")
        .select("doc_id", "n_shingles", shared_ids.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )
