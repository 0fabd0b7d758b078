"""Shipments that run under two waybill numbers, found by the scans both journals hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from journalstate.functions.entries import entries
from journalstate.operators.common import join_lookup
from journalstate.rules import StatusRules
from journalstate.sources.storage import staged

# Keeps rounding from cutting a bound short; a bound that is too wide only adds candidates.
SLACK = 1e-9


def _rarest_first(sets: DataFrame) -> DataFrame:
    """(scan_set, size, tokens): each set's shared scans as (number of sets that hold it, hash), rarest first.

    Scans that no other set holds are only counted, in ``size``: they bring no
    sets together, and as the rarest they stand before all shared ones.  Sets
    without shared scans are left out.
    """
    tokens = sets.select("scan_set", F.size("scans").alias("size"), F.explode("scans").alias("scan"))
    tokens = tokens.select("scan_set", "size", F.xxhash64("scan").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("held_by")).where("held_by > 1")
    counted = join_lookup(tokens, staged(counts.withColumn("weight", F.col("held_by")), "scan-counts"), "token", "weight")
    return counted.groupBy("scan_set", "size").agg(F.array_sort(F.collect_list(F.struct("held_by", "token"))).alias("tokens"))


def _similar_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """(a, b, shared, similarity) of different scan sets that are similar enough.

    Two such sets share a scan among the first few of each, rarest first, and
    what either holds before the first shared one is missing from the other.
    So sets meet by a scan and its place in the smaller set, and the larger set
    asks only for places that leave enough scans to share.  A scan that very
    many journals hold stands last and brings together only sets that are
    nearly all alike up to it.
    """
    share = F.lit(min_similarity)
    ordered = staged(_rarest_first(sets), "ordered-scans")
    first = F.col("size") - F.greatest(F.ceil(F.col("size") * share - SLACK), F.lit(1)) + 1
    alone = F.col("size") - F.size("tokens")
    looked_at = F.slice("tokens", F.lit(1), F.greatest(first.cast("int") - alone, F.lit(0)))
    placed = ordered.select("scan_set", "size", alone.alias("alone"), F.posexplode(looked_at).alias("place", "t"))
    placed = placed.select("scan_set", "size", (F.col("alone") + F.col("place")).alias("place"), "t.token")
    may_differ = F.floor(F.col("size") * 2 * (1 - share) / (1 + share) + SLACK).cast("int")
    smaller = placed.select("token", F.col("place").alias("at"), F.col("scan_set").alias("a"), F.col("size").alias("size_a"))
    larger = placed.where(F.col("place") <= may_differ).select(
        "token",
        F.explode(F.sequence(F.lit(0), may_differ - F.col("place"))).alias("at"),
        F.col("scan_set").alias("b"),
        F.col("size").alias("size_b"),
        "place",
    )
    most = F.least(F.col("size_a") - F.col("at"), F.col("size_b") - F.col("place"))
    met = smaller.join(larger, ["token", "at"]).where(
        (F.struct("size_a", "a") < F.struct("size_b", "b"))
        & (most >= share * (F.col("size_a") + F.col("size_b") - most) - SLACK)
    )
    pairs = staged(met.select("a", "b").distinct(), "pairs-to-compare")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("scan_set")).distinct()
    scans = staged(sets.select("scan_set", "scans").join(compared, "scan_set", "left_semi"), "scans-to-compare")
    both = (
        pairs.join(scans.toDF("a", "scans_a"), "a")
        .join(scans.toDF("b", "scans_b"), "b")
        .select("a", "b", F.size(F.array_intersect("scans_a", "scans_b")).cast("long").alias("shared"), (F.size("scans_a") + F.size("scans_b")).alias("held"))
    )
    similar = both.withColumn("similarity", F.col("shared") / (F.col("held") - F.col("shared")))
    return similar.where(F.col("similarity") >= share).drop("held")


def double_booked_waybills(waybills: DataFrame, rules: StatusRules, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of waybills whose journals hold nearly the same scans, with the number shared and the similarity.

    Scans are a journal's distinct non-empty entries as exact text; similarity
    is the shared ones divided by those that either journal holds.  Journals
    with the same scans are compared once and expanded to pairs at the end, so
    only the result itself grows with their number.  Waybills without scans are
    in no pair.
    """
    scans = F.array_sort(F.array_distinct(F.filter(entries(F.col(rules.journal), rules), lambda e: e != "")))
    held = waybills.select(F.col(rules.key).alias("PK"), scans.alias("scans")).where(F.size("scans") > 0)
    held = staged(held.withColumn("scan_set", F.sha2(F.array_join("scans", rules.entry_delimiter), 256)), "scan-sets")
    sets = staged(held.groupBy("scan_set").agg(F.first("scans").alias("scans"), F.count("*").alias("n")), "distinct-scan-sets")
    same = sets.where("n > 1").select(F.col("scan_set").alias("a"), F.col("scan_set").alias("b"), F.size("scans").cast("long").alias("shared"), F.lit(1.0).alias("similarity"))
    pairs = staged(same.unionByName(_similar_sets(sets, min_similarity)), "similar-scan-sets")
    members = held.select("scan_set", "PK")
    numbers = pairs.join(members.toDF("a", "PK_a"), "a").join(members.toDF("b", "PK_b"), "b")
    return numbers.where("a <> b OR PK_a < PK_b").select(
        F.least("PK_a", "PK_b").alias("first_PK"), F.greatest("PK_a", "PK_b").alias("second_PK"), "shared", "similarity"
    )
