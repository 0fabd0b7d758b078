"""Profiles and validations of the stored wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from journalstate.functions.values import is_anchored, is_eleven_digit_key, trim_blanks
from journalstate.rules import WAYBILL_FAMILIES, StatusRules


def missing_value_profile(waybills: DataFrame, rules: StatusRules, families=WAYBILL_FAMILIES) -> DataFrame:
    """Per family: NULL cells, sentinels, empties, sentinel-led records and other values.

    One pass computes every count; the result is unpivoted afterwards.
    """
    na = F.lit(rules.sentinel)
    led = rules.sentinel + rules.field_delimiter
    aggs = []
    for f in families:
        c = F.col(f)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__nulls"),
            F.count_if(c == na).alias(f"{f}__sentinels"),
            F.count_if(c == F.lit("")).alias(f"{f}__empties"),
            F.count_if(c.startswith(led)).alias(f"{f}__sentinel_led"),
            F.count_if(c.isNotNull() & (c != na) & (c != F.lit("")) & ~c.startswith(led)).alias(f"{f}__values"),
        ]
    kinds = ("nulls", "sentinels", "empties", "sentinel_led", "values")
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("family"), *[F.col(f"{f}__{k}").alias(k) for k in kinds])
            for f in families
        ]
    )
    return waybills.agg(*aggs).select(F.inline(rows))


def journal_state(j, rules: StatusRules):
    return (
        F.when(j.isNull(), F.lit("null"))
        .when(j == F.lit(rules.sentinel), F.lit("sentinel"))
        .when(j == F.lit(""), F.lit("empty"))
        .otherwise(F.lit("present"))
    )


def anchor_profile(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Waybills per (anchored, journal state)."""
    anchored = is_anchored([F.col(a) for a in rules.anchors], rules)
    return waybills.groupBy(
        anchored.alias("anchored"), journal_state(F.col(rules.journal), rules).alias("journal")
    ).agg(F.count(F.lit(1)).alias("waybills"))


def status_time_format(c, rules: StatusRules):
    minute = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z") & F.concat(c, F.lit(":00")).try_cast(
        "timestamp_ntz"
    ).isNotNull()
    second = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z") & c.try_cast(
        "timestamp_ntz"
    ).isNotNull()
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == F.lit(rules.sentinel), F.lit("sentinel"))
        .when(c == F.lit(""), F.lit("empty"))
        .when(minute, F.lit("minute"))
        .when(second, F.lit("second"))
        .otherwise(F.lit("other"))
    )


def dts_format_profile(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Waybills per stored status-time format."""
    return waybills.groupBy(status_time_format(F.col(rules.status_time), rules).alias("format")).agg(
        F.count(F.lit(1)).alias("waybills")
    )


def malformed_keys(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Rows whose key isn't eleven digits, with ``trimmed`` and ``clash``.

    A malformed key clashes when its trimmed form equals another row's key.
    Only the malformed rows take part in the joins; of the others, only keys
    are read.
    """
    key = F.col(rules.key)
    bad = waybills.where(~is_eleven_digit_key(key)).withColumn("trimmed", trim_blanks(key))
    wanted = bad.where(F.col("trimmed") != key).select("trimmed").distinct()
    held = wanted.join(waybills.select(key.alias("trimmed")), "trimmed", "left_semi").withColumn("__held", F.lit(True))
    clash = F.coalesce(F.col("__held") & (F.col("trimmed") != key), F.lit(False))
    return bad.join(held, "trimmed", "left").select(*waybills.columns, "trimmed", clash.alias("clash"))


def key_range_bounds(keys: DataFrame, key: str, ranges: int = 5, sample: int = 10_000) -> DataFrame:
    """``ranges - 1`` split keys cutting the keys into ranges of similar size.

    The splits are those of the ``sample`` keys with the smallest hashes, which
    one pass over the keys finds and which are spread evenly over any order of
    the keys: with 10,000 of them, a fifth of the keys comes out within half a
    percentage point as a rule.  Up to that many keys the splits are exact.
    """
    rows = keys.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    # Python orders text by code point, as the keys are.
    picked = sorted(r["k"] for r in rows.orderBy(F.xxhash64("k"), "k").limit(sample).collect())
    splits = [(i, picked[round(i * len(picked) / ranges)]) for i in range(1, ranges) if len(picked) >= ranges]
    return keys.sparkSession.createDataFrame(splits, "range_index int, split_key string")


# Reference SQL (DuckDB) for the profiles and key checks.
MISSING_VALUE_PROFILE_SQL = """
WITH cells AS (
  SELECT 'PDJ' AS family, PDJ AS v FROM waybills UNION ALL SELECT 'ABM', ABM FROM waybills
  UNION ALL SELECT 'SLT', SLT FROM waybills UNION ALL SELECT 'DLS', DLS FROM waybills
  UNION ALL SELECT 'DTS', DTS FROM waybills UNION ALL SELECT 'ALK', ALK FROM waybills
  UNION ALL SELECT 'SRT', SRT FROM waybills UNION ALL SELECT 'SRJ', SRJ FROM waybills)
SELECT family,
  count(*) FILTER (WHERE v IS NULL) AS nulls,
  count(*) FILTER (WHERE v = 'NA!@#') AS sentinels,
  count(*) FILTER (WHERE v = '') AS empties,
  count(*) FILTER (WHERE starts_with(v, 'NA!@#~')) AS sentinel_led,
  count(*) FILTER (WHERE v IS NOT NULL AND v <> 'NA!@#' AND v <> '' AND NOT starts_with(v, 'NA!@#~')) AS "values"
FROM cells GROUP BY family"""
ANCHOR_PROFILE_SQL = """
SELECT ((ABM IS NOT NULL AND ABM <> 'NA!@#') OR (SLT IS NOT NULL AND SLT <> 'NA!@#')) AS anchored,
  CASE WHEN PDJ IS NULL THEN 'null' WHEN PDJ = 'NA!@#' THEN 'sentinel' WHEN PDJ = '' THEN 'empty' ELSE 'present' END AS journal,
  count(*) AS waybills
FROM waybills GROUP BY 1, 2"""
DTS_FORMAT_PROFILE_SQL = """
SELECT CASE
    WHEN DTS IS NULL THEN 'null'
    WHEN DTS = 'NA!@#' THEN 'sentinel'
    WHEN DTS = '' THEN 'empty'
    WHEN regexp_full_match(DTS, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
      AND try_strptime(DTS, '%Y-%m-%d %H:%M') IS NOT NULL THEN 'minute'
    WHEN regexp_full_match(DTS, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(DTS, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'second'
    ELSE 'other' END AS format,
  count(*) AS waybills
FROM waybills GROUP BY 1"""
VALIDATE_WAYBILL_KEYS_SQL = """
WITH malformed AS (
  SELECT PK, regexp_replace(PK, '^[ \\t]+|[ \\t]+$', '', 'g') AS trimmed FROM waybills
  WHERE NOT regexp_full_match(PK, '[0-9]{11}'))
SELECT m.PK, m.trimmed, EXISTS (SELECT 1 FROM waybills w WHERE w.PK = m.trimmed AND w.PK <> m.PK) AS clash
FROM malformed m"""
