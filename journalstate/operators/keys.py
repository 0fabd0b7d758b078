"""Key lookups and the resolution of requested audit keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from journalstate.functions.values import trim_blanks
from journalstate.operators.common import broadcast_bounded
from journalstate.rules import StatusRules

# Up to this many requested keys become an IN list that reaches the Parquet
# reader as a pushed filter; more keys join instead.
INLINE_KEY_LIMIT = 1_000


def key_filter(
    requested: DataFrame, rules: StatusRules, inline_limit: int = INLINE_KEY_LIMIT
) -> Callable[[DataFrame], DataFrame]:
    """A function keeping the rows of a table whose key is one of ``requested``'s keys.

    The keys are looked at once: a short list becomes ``PK IN (...)``, which
    reaches the Parquet reader as a pushed filter (row groups of a
    key-sorted table are skipped); a longer one becomes a semi join,
    broadcast only when its size is checked.  The same function can be
    applied to several tables.
    """
    keys = requested.select(F.col(rules.key)).where(F.col(rules.key).isNotNull()).distinct()
    few = keys.limit(inline_limit + 1).collect()
    if len(few) <= inline_limit:
        listed = [r[0] for r in few]
        return lambda table: table.where(F.col(rules.key).isin(*listed))
    probe = broadcast_bounded(keys)
    return lambda table: table.join(probe, rules.key, "left_semi")


def lookup_keys(table: DataFrame, requested: DataFrame, rules: StatusRules, inline_limit: int = INLINE_KEY_LIMIT) -> DataFrame:
    """Rows of ``table`` whose key equals a requested key exactly; one row per key."""
    return key_filter(requested, rules, inline_limit)(table)


def audit_key_resolution(
    audit_keys: DataFrame, waybills: DataFrame, copies: DataFrame, rules: StatusRules
) -> DataFrame:
    """Per distinct requested key: requests, last request, and where it is found."""
    k = rules.key
    asked = audit_keys.groupBy(k).agg(
        F.count(F.lit(1)).alias("requests"), F.max("requested_at").alias("last_requested")
    ).withColumn("__trimmed", trim_blanks(F.col(k)))
    probes = broadcast_bounded(
        asked.select(F.col(k).alias("__probe")).union(asked.select(F.col("__trimmed").alias("__probe"))).distinct()
    )
    in_waybills = waybills.select(F.col(k).alias("__probe")).join(probes, "__probe", "left_semi")
    in_copies = copies.select(F.col(k).alias("__probe")).join(probes, "__probe", "left_semi")
    found = in_waybills.select("__probe", F.lit(True).alias("__hit"))
    copied = in_copies.select("__probe", F.lit(True).alias("__hit"))
    out = (
        asked.join(found.withColumnRenamed("__probe", k).withColumnRenamed("__hit", "found"), k, "left")
        .join(
            found.withColumnRenamed("__probe", "__trimmed").withColumnRenamed("__hit", "found_trimmed"),
            "__trimmed",
            "left",
        )
        .join(copied.withColumnRenamed("__probe", k).withColumnRenamed("__hit", "in_copies"), k, "left")
    )
    return out.select(
        k,
        "requests",
        "last_requested",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        F.coalesce(F.col("found_trimmed"), F.lit(False)).alias("found_trimmed"),
        F.coalesce(F.col("in_copies"), F.lit(False)).alias("in_copies"),
    )


# Reference SQL (DuckDB) for the key lookups.
LOOKUP_KEYS_SQL = """
SELECT PK, PDJ, ABM, SLT, DLS, DTS, ALK, SRT, SRJ FROM waybills WHERE PK IN (SELECT PK FROM audit_keys)"""
AUDIT_KEY_RESOLUTION_SQL = """
SELECT a.PK, count(*) AS requests, max(a.requested_at) AS last_requested,
  bool_or(a.PK IN (SELECT PK FROM waybills)) AS found,
  bool_or(regexp_replace(a.PK, '^[ \\t]+|[ \\t]+$', '', 'g') IN (SELECT PK FROM waybills)) AS found_trimmed,
  bool_or(a.PK IN (SELECT PK FROM waybill_copies)) AS in_copies
FROM audit_keys a GROUP BY a.PK"""
