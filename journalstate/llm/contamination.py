"""Benchmark items inside documents, by size-partitioned min-hash containment.

An item is contained when at least three quarters of its five-word shingles
occur in a document, however long that is.  Items are partitioned by size;
each partition's signature holds as many of an item's smallest shingle hashes
as guarantee that a document containing the item has one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from journalstate.llm.components import staged
from journalstate.operators.common import broadcast_bounded

LEAST_CONTAINMENT = 0.75


def _shingles(texts: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``shingles``: hashes of every five words, or of all words of a shorter text."""
    spaces = r"\t\n\u000B\f\r "
    words = F.expr(f"split(trim(BOTH '{spaces}' FROM lower(text)), '[ \\\\t-\\\\r]+')")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    shingles = F.expr(
        """CASE WHEN size(words) < 5 THEN array(xxhash64(words))
        ELSE transform(sequence(0, size(words) - 5), i -> xxhash64(words[i], words[i+1], words[i+2], words[i+3], words[i+4])) END"""
    )
    # Callers unfold the arrays with explode_outer: for a plain explode Catalyst adds
    # a filter on their size, which repeats all of this work per shingle.
    sound = texts.where(F.col("text").isNotNull() & F.col("text").rlike(r"[^ \t-\r]"))
    return sound.select(*keep, hashed.alias("words")).select(*keep, shingles.alias("shingles"))


def _signature() -> Column:
    """The smallest hashes of an item; their number follows from the largest size of its partition.

    An item with n shingles may miss a quarter of them, so of any n // 4 + 1
    shingles one must be in the document.
    """
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")
    missing = F.floor(largest * (1 - LEAST_CONTAINMENT)).cast("int")
    return F.slice(F.array_sort("shingles"), 1, missing + 1)


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles, containment) of items that documents contain.

    Takes ``docs`` (doc_id, text) and ``items`` (item_id, text).  Documents are
    searched for signature hashes; those found are then compared with the full
    items.  Rows without an id or without words contain nothing and are
    contained nowhere; rows repeating an id are one document or item with
    several texts.  Further columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id IS NOT NULL")
    items = _shingles(items, "item_id").groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("shingles"))
    items = staged(items.withColumn("signature", _signature()), "benchmark-items")
    signatures = broadcast_bounded(items.select("item_id", F.explode("signature").alias("shingle")))
    found = (
        _shingles(docs, "doc_id")
        .select("doc_id", F.explode_outer("shingles").alias("shingle"))
        .join(signatures, "shingle")
        .select("doc_id", "item_id")
        .distinct()
    )
    found = staged(found, "benchmark-candidates")
    suspects = docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi")
    full = items.select("item_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    return (
        _shingles(suspects, "doc_id")
        .select("doc_id", F.explode_outer(F.array_distinct("shingles")).alias("shingle"))
        .join(broadcast_bounded(full), "shingle")
        .join(found, ["doc_id", "item_id"], "left_semi")
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count_distinct("shingle").alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= LEAST_CONTAINMENT)
        .select("doc_id", "item_id", "n_shared", "n_shingles", "containment")
    )
