"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of equal slots.  Van der Corput points, mapped through the
sources' cumulative shares, say which source fills which slot, so every
stretch of the mix holds each source in about its share.  A source's slots are
filled with equal blocks of its shuffled words, from the front again when the
words run out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from journalstate.llm.components import staged
from journalstate.operators.common import broadcast_bounded

BLOCK_WORDS = 4_096
# A source is repeated at most so often.
MOST_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source of ``sizes`` (source, size): source_size, target and its stretch of points.

    Sources, by code point with null last, weigh 1, 2, 3, 1, 2, 3 and so on,
    and share the words of all.  A target stops at MOST_PASSES times its
    source; the rest is shared again by weight.  With sources ordered by limit
    over weight, the stopped ones come first, so one running sum finds them.
    The table has one row per source.
    """
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.col("place") % 3 + 1)
        .withColumn("most", F.col("source_size") * MOST_PASSES)
        .withColumn("all", F.sum("source_size").over(whole))
        .withColumn("level", (F.col("all") - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after))
        .withColumn("stopped", F.col("most") <= F.col("weight") * F.col("level"))
    )
    free = F.col("all") - F.sum(F.when(F.col("stopped"), F.col("most")).otherwise(0)).over(whole)
    free_weight = F.sum(F.when(F.col("stopped"), 0).otherwise(F.col("weight"))).over(whole)
    sources = sources.withColumn(
        "target", F.when(F.col("stopped"), F.col("most").cast("double")).otherwise(free * F.col("weight") / free_weight)
    )
    # Every source has one point at least; the others go by cumulative share.
    bits = F.ceil(F.log2(F.greatest(F.col("all") / BLOCK_WORDS, 2 * F.count("*").over(whole), F.lit(2.0))))
    reached = F.sum("target").over(by_name)
    points = F.pow(F.lit(2.0), "bits") - F.count("*").over(whole)
    edge = lambda share: F.floor(F.least(share / F.greatest("all", F.lit(1)), F.lit(1.0)) * points)
    return (
        sources.withColumn("bits", bits.cast("int"))
        .withColumn("first_point", edge(reached - F.col("target")) + F.col("place"))
        .withColumn("points", edge(reached) + F.col("place") + 1 - F.col("first_point"))
        .withColumn("taken_words", F.floor(F.col("target") + 1e-6))
        .withColumn("block", F.greatest(F.ceil(F.col("taken_words") / F.col("points")), F.lit(1)))
        .select("source", "source_size", "target", "bits", "first_point", "taken_words", "block")
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text, source): its size and where the mix takes it.

    Returns doc_id, source, size (words), source_size, target and ``pieces``:
    an array of (slot, first_word, n_words), empty where the mix takes nothing.
    Read in the order of their slots, the pieces are the mix.  Reruns agree.

    Documents follow each other within a source in the order of a hash.  Their
    running word count is summed per bucket of hashes and then over buckets,
    so a source with most of the documents is spread over many tasks.

    Null and blank texts have size 0 and no pieces; null is a source of its
    own; repeated rows count one by one; an empty table gives an empty result.
    """
    sized = staged(
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    buckets = max(1, int(sized.count() ** 0.5))
    order = F.xxhash64("doc_id", "size")
    sized = sized.withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    in_bucket = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sized.groupBy("source", "bucket")
        .agg(F.sum("size").alias("held"))
        .select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    )
    targets = broadcast_bounded(source_targets(sized).withColumnRenamed("source", "t"))
    placed = (
        sized.withColumn("inside", F.coalesce(F.sum("size").over(in_bucket), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .join(targets, F.col("source").eqNullSafe(F.col("t")))
        .withColumn("start", F.col("offset") + F.col("inside"))
    )
    passes = F.expr(
        f"""filter(transform(sequence(0, {MOST_PASSES - 1}), p -> struct(
            start + p * source_size AS a, least(start + p * source_size + size, taken_words) AS b)), x -> x.a < x.b)"""
    )
    # The point of rank r in a source's stretch is first_point + r; its place in
    # the sequence has the same bits in reverse.
    pieces = F.expr(
        """flatten(transform(passes, x -> transform(sequence(x.a div block, (x.b - 1) div block), r -> struct(
            CAST(conv(reverse(lpad(bin(first_point + r), bits, '0')), 2, 10) AS BIGINT) AS slot,
            greatest(x.a, r * block) - x.a AS first_word,
            least(x.b, (r + 1) * block) - greatest(x.a, r * block) AS n_words))))"""
    )
    return placed.withColumn("passes", passes).select("doc_id", "source", "size", "source_size", "target", pieces.alias("pieces"))
