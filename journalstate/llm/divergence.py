"""How differently the sources of a language write, term by term and pair by pair.

Every group of documents (a source within a language) is held as arrays of
(term id, count) in the order of the ids, cut into blocks of neighbouring ids.
A task takes one unordered pair of groups and one block, finds the terms that
both hold by a galloping search of the shorter array in the longer one, and
prices these, the terms that only one side holds and those that neither does.
Both directions of the pair come from that one sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from journalstate.llm.words import text_slices
from journalstate.sources.storage import staged

# A term counts if this many documents of its language hold it.
LEAST_DOCUMENTS = 30
# Terms reported per group.
TOP_TERMS = 50
# Occurrences added to every count, and the unit of the shares.
SMOOTHING = 5
UNIT = 1_000_000_000
# Neighbouring term ids per block, which bounds what a pair's task holds.
BLOCK = 1 << 16

_GROUP = ["lang", "source"]


def _counted_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per group, for about a megabyte of text at a time."""
    for batch in batches:
        group = pa.StructArray.from_arrays([batch["lang"], batch["source"]], _GROUP)
        names, group = np.unique([f"{len(g['lang'])}:{g['lang']}{g['source']}" for g in group.to_pylist()], return_inverse=True)
        example = np.zeros(len(names), np.int64)
        example[group] = np.arange(len(group))
        for first, end, data, offsets in text_slices(batch["text"]):
            lowered = data | np.uint8(32)
            kept = (data >= 128) | ((lowered >= ord("a")) & (lowered <= ord("z")))
            before = np.zeros(len(data), bool)
            before[1:] = kept[:-1]
            before[offsets[(offsets > 0) & (offsets < len(data))]] = False
            start = np.flatnonzero(kept & ~before)
            if not len(start):
                continue
            letters = np.where(data < 128, lowered, data)[kept]
            ends = np.append(np.cumsum(kept)[start] - 1, len(letters))
            held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
            terms = held.dictionary_encode()
            term = terms.indices.to_numpy().astype(np.int64)
            row = np.searchsorted(offsets, start, "right") - 1
            n_terms = len(terms.dictionary)
            in_document, n = np.unique(row * n_terms + term, return_counts=True)
            key = group[first + in_document // n_terms] * n_terms + in_document % n_terms
            keys, at = np.unique(key, return_inverse=True)
            of_group = pa.array(example[keys // n_terms])
            columns = [batch["lang"].take(of_group), batch["source"].take(of_group), terms.dictionary.take(pa.array(keys % n_terms)).cast(pa.large_string()).cast(pa.string())]
            columns += [pa.array(np.bincount(at, n).astype(np.int64)), pa.array(np.bincount(at))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): terms are runs of letters and of characters beyond ASCII, A-Z in lower case."""
    counted = docs.mapInArrow(_counted_slices, "lang string, source string, term string, n long, documents long")
    return counted.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _price(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group in billionths, in whole numbers of any size."""
    part = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.lit(1).cast("long") + F.call_function("div", part, (total + terms * SMOOTHING).cast("decimal(20,0)"))


def prices(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``_price`` of many counts; divides in three steps, since the whole product could pass 64 bits."""
    whole = total + SMOOTHING * terms
    quotient, rest = np.divmod(counts + SMOOTHING, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + more
    return quotient + 1


def pair_divergence(left: tuple, right: tuple, terms: int, in_block: int) -> int:
    """The summed difference of two groups' prices over a block of ``in_block`` terms.

    Each side is (sorted term ids, counts, total count of the group).
    """
    short, long = sorted((left, right), key=lambda side: len(side[0]))
    at = np.searchsorted(long[0], short[0])
    at_most = np.minimum(at, max(len(long[0]) - 1, 0))
    both = long[0][at_most] == short[0] if len(long[0]) else np.zeros(len(short[0]), bool)
    alone = np.ones(len(long[0]), bool)
    alone[at_most[both]] = False
    short_price, long_price = prices(short[1], short[2], terms), prices(long[1], long[2], terms)
    short_none, long_none = (int(prices(np.zeros(1, np.int64), side[2], terms)[0]) for side in (short, long))
    shared = np.abs(short_price[both] - long_price[at_most[both]]).sum()
    one_sided = np.abs(short_price[~both] - long_none).sum() + np.abs(long_price[alone] - short_none).sum()
    absent = in_block - len(short[0]) - int(alone.sum())
    return int(shared) + int(one_sided) + absent * abs(short_none - long_none)


def _priced_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = []
        for side in ("one", "other"):
            ids, counts = batch[f"{side}_ids"], batch[f"{side}_counts"]
            totals = batch[f"{side}_total"].to_pylist()
            sides.append([(ids[i].values.to_numpy(), counts[i].values.to_numpy(), totals[i]) for i in range(len(ids))])
        sizes = zip(batch["terms"].to_pylist(), batch["in_block"].to_pylist())
        value = [pair_divergence(*pair, *size) for *pair, size in zip(*sides, sizes)]
        yield pa.RecordBatch.from_arrays([batch["lang"], batch["one"], batch["other"], pa.array(value, pa.int64())], ["lang", "one", "other", "value"])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Per source of a language, its distance to each other source and the terms it favours.

    ``docs`` has text, lang and source; other columns are not read, and nulls
    count as empty text.  Kept terms are those in at least ``least_documents``
    documents of the language.  A term's price in a group is 1 + its smoothed
    share in whole billionths.  Rows of ``part``:

    * ``pair``: ``item`` is another source, ``value`` the summed difference of
      all kept terms' prices (0 if no term is kept);
    * ``term``: ``item`` is a term priced above its price in the whole language,
      ``value`` the difference; the ``top`` greatest.

    ``rank`` counts from 1 within a group and part, by value, then item.
    Groups without any term have pairs too; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = staged(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    kept = kept.where(F.col("documents") >= least_documents).drop("documents")
    # Written with their ids, so that every later step sees the same ones.
    kept = staged(kept.withColumn("id", F.monotonically_increasing_id()), "kept-terms")
    held = staged(counts.join(kept, ["lang", "term"]).select(*_GROUP, "term", "id", "n", "lang_n"), "held-terms")

    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = held.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*_GROUP).distinct().join(totals, _GROUP, "left").join(languages, "lang", "left")
    groups = staged(groups.fillna(0, ["total", "terms", "lang_total"]), "term-groups")

    ranked = Window.partitionBy(*_GROUP, "part").orderBy(F.col("value").desc(), "item")
    above = _price(F.col("n"), F.col("total"), F.col("terms")) - _price(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    favoured = (
        held.join(groups, _GROUP)
        .select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value"))
        .where("value > 0")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top)
    )

    block = F.floor(F.col("id") / BLOCK).alias("block")
    blocks = kept.groupBy("lang", block).agg(F.count("*").alias("in_block"))
    in_order = F.array_sort(F.collect_list(F.struct("id", "n")))
    arrays = held.groupBy(*_GROUP, block).agg(in_order.alias("held"))
    cells = groups.join(blocks, "lang").join(arrays, [*_GROUP, "block"], "left")
    cells = staged(
        cells.select(
            *_GROUP, "block", "in_block", "terms", "total",
            F.coalesce(F.col("held.id"), F.array().cast("array<long>")).alias("ids"),
            F.coalesce(F.col("held.n"), F.array().cast("array<long>")).alias("counts"),
        ),
        "term-arrays",
    )

    def side(name: str, *more: str) -> DataFrame:
        own = {"source": name, "ids": f"{name}_ids", "counts": f"{name}_counts", "total": f"{name}_total"}
        return cells.select("lang", "block", *more, *[F.col(c).alias(to) for c, to in own.items()])

    pairs = side("one", "in_block", "terms").join(side("other"), ["lang", "block"]).where("one < other")
    priced = pairs.mapInArrow(_priced_pairs, "lang string, one string, other string, value long")
    priced = priced.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    names = groups.select("lang", F.col("source").alias("one"))
    every = names.join(names.withColumnRenamed("one", "other"), "lang").where("one < other")
    distances = every.join(priced, ["lang", "one", "other"], "left").fillna(0, ["value"])
    both_ways = F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item")))
    near = distances.select("lang", F.lit("pair").alias("part"), "value", F.inline(both_ways))
    near = near.withColumn("rank", F.row_number().over(ranked)).select(*favoured.columns)
    return near.unionByName(favoured)
