"""Status derivation and the reports built on it.

Every operator here is one scan and one projection of the waybill table,
plus at most one aggregation whose partial half runs before the shuffle, so
even a status that holds a third of all rows costs one small exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from journalstate.functions.clock import Clock
from journalstate.functions.entries import entry_code, entry_station
from journalstate.functions.journal import text_date
from journalstate.functions.status import STATUS_RULES_SQL, with_status
from journalstate.functions.values import has_retained_prefix
from journalstate.operators.common import broadcast_bounded, keep_computed, unpivot_columns
from journalstate.rules import StatusRules


def derive_status(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """PK and the newly derived status; never NULL."""
    return with_status(waybills, rules, clock, status_out="__new").select(
        rules.key, F.col("__new").alias(rules.status)
    )


def derive_status_time(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """PK and the newly derived status time text; never NULL."""
    return with_status(waybills, rules, clock, time_out="__new").select(
        rules.key, F.col("__new").alias(rules.status_time)
    )


def derive_both(waybills: DataFrame, rules: StatusRules, clock: Clock, rule: bool = False) -> DataFrame:
    """The table with ``new_DLS``, ``new_DTS`` (and ``rule``) added beside the stored values."""
    return with_status(
        waybills, rules, clock, status_out="new_DLS", time_out="new_DTS", rule_out="rule" if rule else None
    )


def refresh_rows(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """The table with DLS and DTS rewritten in place on every row."""
    return with_status(waybills, rules, clock, status_out=rules.status, time_out=rules.status_time)


def rule_change_impact(waybills: DataFrame, current: StatusRules, proposed: StatusRules, clock: Clock) -> DataFrame:
    """Waybills whose new status or time would differ under ``proposed`` rules, with both values.

    Both sets of rules read the same row of one scan.
    """
    key = current.key
    now = with_status(waybills, current, clock, status_out="current_DLS", time_out="current_DTS")
    both = with_status(now, proposed, clock, status_out="proposed_DLS", time_out="proposed_DTS")
    differs = (F.col("current_DLS") != F.col("proposed_DLS")) | (F.col("current_DTS") != F.col("proposed_DTS"))
    return keep_computed(both.select(key, "current_DLS", "proposed_DLS", "current_DTS", "proposed_DTS"), differs)


def status_counts(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """Waybills per newly derived status, every status returned."""
    return (
        derive_status(waybills, rules, clock)
        .groupBy(rules.status)
        .agg(F.count(F.lit(1)).alias("waybills"))
    )


def status_counts_by_label(
    waybills: DataFrame, status_codes: DataFrame, rules: StatusRules, clock: Clock
) -> DataFrame:
    """Status counts with the code's kind and label; NULL for statuses that are no code."""
    codes = broadcast_bounded(status_codes.select(F.col("code"), "kind", "label"))
    counts = status_counts(waybills, rules, clock)
    return counts.join(codes, counts[rules.status] == codes["code"], "left").select(
        rules.status, "kind", "label", "waybills"
    )


def status_day_counts(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """Waybills per new status and the first ten characters of the new status time."""
    return (
        derive_both(waybills, rules, clock)
        .groupBy(F.col("new_DLS").alias(rules.status), F.substring("new_DTS", 1, 10).alias("day"))
        .agg(F.count(F.lit(1)).alias("waybills"))
    )


def status_rule_breakdown(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """Waybills per deciding rule."""
    return (
        with_status(waybills, rules, clock, rule_out="rule")
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("waybills"))
    )


def status_transitions(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """Waybills per (stored status, new status) pair; a stored NULL is its own group."""
    return (
        with_status(waybills, rules, clock, status_out="new_DLS")
        .groupBy(F.col(rules.status).alias("old_DLS"), "new_DLS")
        .agg(F.count(F.lit(1)).alias("waybills"))
    )


def changed_status_rows(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """Waybills whose refresh would change the stored status or time (exact, NULL-safe)."""
    derived = derive_both(waybills, rules, clock).select(
        rules.key,
        F.col(rules.status).alias("old_DLS"),
        "new_DLS",
        F.col(rules.status_time).alias("old_DTS"),
        "new_DTS",
    )
    changed = ~F.col("old_DLS").eqNullSafe(F.col("new_DLS")) | ~F.col("old_DTS").eqNullSafe(F.col("new_DTS"))
    return keep_computed(derived, changed)


def refresh_run_report(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """One row: rows read and rows whose status, time or either would change."""
    derived = derive_both(waybills, rules, clock)
    dls = ~F.col(rules.status).eqNullSafe(F.col("new_DLS"))
    dts = ~F.col(rules.status_time).eqNullSafe(F.col("new_DTS"))
    return derived.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(dls).alias("dls_changed"),
        F.count_if(dts).alias("dts_changed"),
        F.count_if(dls | dts).alias("any_changed"),
    )


def _age_bucket(status_time: Column, clock: Clock) -> Column:
    """Days from a status time's date to the clock's date, as a reporting bucket.

    Negative ages fall in '0-2'; a time whose first 10 characters are no date
    gives 'unknown'.
    """
    age = F.datediff(clock.date, text_date(F.substring(status_time, 1, 10)))
    return (
        F.when(age.isNull(), F.lit("unknown"))
        .when(age <= 2, F.lit("0-2"))
        .when(age <= 7, F.lit("3-7"))
        .when(age <= 30, F.lit("8-30"))
        .otherwise(F.lit("31+"))
    )


def undelivered_aging(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """Open ('UD') waybills by days since their new status time."""
    derived = keep_computed(
        derive_both(waybills, rules, clock).select("new_DLS", "new_DTS"), F.col("new_DLS") == F.lit(rules.open_status)
    )
    return derived.groupBy(_age_bucket(F.col("new_DTS"), clock).alias("bucket")).agg(
        F.count(F.lit(1)).alias("waybills")
    )


def open_waybills_by_station(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """Open ('UD') waybills per station of their last journal entry and age bucket.

    The last entry by position is the one an open waybill's new status time
    is read from, so its station is where the shipment was last scanned;
    grouped with the buckets of ``undelivered_aging`` this shows where open
    shipments wait and for how long.  A last entry without a station field
    gives a NULL station.  The grouping keys are few (stations times five
    buckets), so partial aggregation collapses each task's rows before the
    shuffle however the waybills are spread over stations.
    """
    derived = keep_computed(
        derive_both(waybills, rules, clock).select(rules.journal, "new_DLS", "new_DTS"),
        F.col("new_DLS") == F.lit(rules.open_status),
    )
    last_entry = F.substring_index(F.col(rules.journal), rules.entry_delimiter, -1)
    return derived.groupBy(
        entry_station(last_entry, rules).alias("station"), _age_bucket(F.col("new_DTS"), clock).alias("bucket")
    ).agg(F.count(F.lit(1)).alias("waybills"))


def station_backlog_by_day(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """Open ('UD') waybills per station of their last journal entry and day of that entry.

    ``day`` is the first 10 characters of the new status time, which for an
    open waybill is read from its last entry by position; so each row counts
    the shipments still waiting at a station since a given day, and a run of
    days per station shows where open shipments pile up over time.  A last
    entry without a station field gives a NULL station.  Stations times days
    is small next to the waybills, and partial aggregation collapses each
    task's rows before the one shuffle.
    """
    derived = keep_computed(
        derive_both(waybills, rules, clock).select(rules.journal, "new_DLS", "new_DTS"),
        F.col("new_DLS") == F.lit(rules.open_status),
    )
    last_entry = F.substring_index(F.col(rules.journal), rules.entry_delimiter, -1)
    return derived.groupBy(
        entry_station(last_entry, rules).alias("station"), F.substring("new_DTS", 1, 10).alias("day")
    ).agg(F.count(F.lit(1)).alias("waybills"))


def stale_marker_followups(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """Waybills the refresh closes as 'I' because a hold marker aged out, with their last entry.

    These are the unanchored rows decided by the ageing rule.  For each, the
    last journal entry by position gives the code, station and time text
    (16 characters) of the last scan, and ``idle_days`` counts the days from
    that entry's date to the clock's date (NULL when its first 10 characters
    are no date): a follow-up list of shipments whose hold lapsed.  One
    projection and no shuffle.
    """
    decided = keep_computed(
        with_status(
            waybills.select(rules.key, rules.journal, *rules.anchors, rules.status, rules.status_time),
            rules,
            clock,
            rule_out="rule",
        ).select(rules.key, rules.journal, "rule"),
        F.col("rule") == F.lit("unanchored_stale"),
    )
    last_entry = F.substring_index(F.col(rules.journal), rules.entry_delimiter, -1)
    return decided.select(
        rules.key,
        entry_code(last_entry, rules).alias("last_code"),
        entry_station(last_entry, rules).alias("last_station"),
        F.substring(last_entry, 1, 16).alias("last_time"),
        F.datediff(clock.date, text_date(F.substring(last_entry, 1, 10))).alias("idle_days"),
    )


def sample_per_status(
    waybills: DataFrame, rules: StatusRules, clock: Clock, seed: int = 0, per_status: int = 20
) -> DataFrame:
    """``min(per_status, c)`` waybills drawn uniformly from each new status.

    A seeded hash of the key orders each status group, so the same seed gives
    the same rows on any partitioning and on task retries.  The rank filter
    becomes a window group limit that keeps only the first rows of each
    status in every partition before the shuffle, so a status holding most
    of the table moves ``per_status`` rows per partition, not the group.
    """
    derived = derive_status(waybills, rules, clock).withColumn(
        "__draw", F.xxhash64(F.col(rules.key), F.lit(seed))
    )
    order = Window.partitionBy(rules.status).orderBy("__draw", rules.key)
    return (
        derived.withColumn("__rank", F.row_number().over(order))
        .where(F.col("__rank") <= per_status)
        .select(rules.key, rules.status)
    )


def preview_status(waybills: DataFrame, rules: StatusRules, clock: Clock, n: int = 20) -> DataFrame:
    """The ``n`` smallest keys with their new status; only their journals are read and searched."""
    lowest = waybills.select(rules.key).orderBy(rules.key).limit(n)
    shown = waybills.join(F.broadcast(lowest), rules.key, "left_semi")
    return derive_status(shown, rules, clock).orderBy(rules.key).limit(n)


def retained_status_rows(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Waybills whose stored status starts with a closure code's number."""
    return waybills.where(has_retained_prefix(F.col(rules.status), rules)).select(rules.key, rules.status)


def invalid_stored_status(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Waybills whose stored status is outside the known vocabulary (exact comparison)."""
    s = F.col(rules.status)
    known = [rules.inactive_status, rules.open_status, rules.sentinel, *rules.closure_codes]
    valid = s.isNull() | s.isin(*known) | has_retained_prefix(s, rules)
    return waybills.where(~valid).select(rules.key, rules.status)


def status_cells(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """New status and time as cells (row_key, family, qualifier, value) in UTF-8 bytes."""
    derived = with_status(
        waybills.select(rules.key, rules.journal, *rules.anchors, rules.status, rules.status_time),
        rules,
        clock,
        status_out=rules.status,
        time_out=rules.status_time,
    )
    long = unpivot_columns(derived, rules.key, [rules.status, rules.status_time], "family", "__text")
    return long.select(
        F.encode(rules.key, "UTF-8").alias("row_key"),
        "family",
        F.lit(rules.qualifier).alias("qualifier"),
        F.encode("__text", "UTF-8").alias("value"),
    )


# Reference SQL (DuckDB) for the status reports, over the pinned report clock.
DERIVE_STATUS_SQL = STATUS_RULES_SQL + "SELECT PK, new_DLS AS DLS FROM derived"
DERIVE_STATUS_TIME_SQL = STATUS_RULES_SQL + "SELECT PK, new_DTS AS DTS FROM derived"
STATUS_COUNTS_SQL = STATUS_RULES_SQL + "SELECT new_DLS AS DLS, count(*) AS waybills FROM derived GROUP BY new_DLS"
STATUS_COUNTS_BY_LABEL_SQL = STATUS_RULES_SQL + """
SELECT d.new_DLS AS DLS, c.kind, c.label, count(*) AS waybills
FROM derived d LEFT JOIN status_codes c ON c.code = d.new_DLS
GROUP BY d.new_DLS, c.kind, c.label"""
STATUS_DAY_COUNTS_SQL = STATUS_RULES_SQL + """
SELECT new_DLS AS DLS, substring(new_DTS, 1, 10) AS day, count(*) AS waybills
FROM derived GROUP BY 1, 2"""
STATUS_RULE_BREAKDOWN_SQL = STATUS_RULES_SQL + "SELECT rule, count(*) AS waybills FROM derived GROUP BY rule"
STATUS_TRANSITIONS_SQL = STATUS_RULES_SQL + """
SELECT DLS AS old_DLS, new_DLS, count(*) AS waybills FROM derived GROUP BY 1, 2"""
CHANGED_STATUS_ROWS_SQL = STATUS_RULES_SQL + """
SELECT PK, DLS AS old_DLS, new_DLS, DTS AS old_DTS, new_DTS FROM derived
WHERE DLS IS DISTINCT FROM new_DLS OR DTS IS DISTINCT FROM new_DTS"""
REFRESH_RUN_REPORT_SQL = STATUS_RULES_SQL + """
SELECT count(*) AS rows,
  count(*) FILTER (WHERE DLS IS DISTINCT FROM new_DLS) AS dls_changed,
  count(*) FILTER (WHERE DTS IS DISTINCT FROM new_DTS) AS dts_changed,
  count(*) FILTER (WHERE DLS IS DISTINCT FROM new_DLS OR DTS IS DISTINCT FROM new_DTS) AS any_changed
FROM derived"""
UNDELIVERED_AGING_SQL = STATUS_RULES_SQL + """
, aged AS (
  SELECT date_diff('day',
    CASE WHEN regexp_full_match(substring(new_DTS, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(substring(new_DTS, 1, 10), '%Y-%m-%d')::DATE END,
    (SELECT as_of FROM clock)::DATE) AS age
  FROM derived WHERE new_DLS = 'UD')
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 2 THEN '0-2' WHEN age <= 7 THEN '3-7'
  WHEN age <= 30 THEN '8-30' ELSE '31+' END AS bucket, count(*) AS waybills
FROM aged GROUP BY 1"""
OPEN_WAYBILLS_BY_STATION_SQL = STATUS_RULES_SQL + """
, open_rows AS (
  SELECT string_split(string_split(PDJ, '|')[-1], '~') AS fields,
    date_diff('day',
      CASE WHEN regexp_full_match(substring(new_DTS, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(substring(new_DTS, 1, 10), '%Y-%m-%d')::DATE END,
      (SELECT as_of FROM clock)::DATE) AS age
  FROM derived WHERE new_DLS = 'UD')
SELECT CASE WHEN len(fields) >= 3 THEN fields[3] END AS station,
  CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 2 THEN '0-2' WHEN age <= 7 THEN '3-7'
    WHEN age <= 30 THEN '8-30' ELSE '31+' END AS bucket, count(*) AS waybills
FROM open_rows GROUP BY 1, 2"""
STATION_BACKLOG_BY_DAY_SQL = STATUS_RULES_SQL + """
, open_rows AS (
  SELECT string_split(string_split(PDJ, '|')[-1], '~') AS fields, substring(new_DTS, 1, 10) AS day
  FROM derived WHERE new_DLS = 'UD')
SELECT CASE WHEN len(fields) >= 3 THEN fields[3] END AS station, day, count(*) AS waybills
FROM open_rows GROUP BY 1, 2"""
STALE_MARKER_FOLLOWUPS_SQL = STATUS_RULES_SQL + """
, lapsed AS (
  SELECT PK, string_split(PDJ, '|')[-1] AS last_entry FROM derived WHERE rule = 'unanchored_stale')
SELECT PK,
  CASE WHEN len(string_split(last_entry, '~')) >= 2 THEN string_split(last_entry, '~')[2] END AS last_code,
  CASE WHEN len(string_split(last_entry, '~')) >= 3 THEN string_split(last_entry, '~')[3] END AS last_station,
  substring(last_entry, 1, 16) AS last_time,
  date_diff('day',
    CASE WHEN regexp_full_match(substring(last_entry, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(substring(last_entry, 1, 10), '%Y-%m-%d')::DATE END,
    (SELECT as_of FROM clock)::DATE) AS idle_days
FROM lapsed"""
PREVIEW_STATUS_SQL = STATUS_RULES_SQL + "SELECT PK, new_DLS AS DLS FROM derived ORDER BY PK LIMIT 20"
REFRESH_DELIVERY_STATUS_SQL = STATUS_RULES_SQL + """
SELECT PK, PDJ, ABM, SLT, new_DLS AS DLS, new_DTS AS DTS, ALK, SRT, SRJ FROM derived"""
RETAINED_STATUS_ROWS_SQL = """
SELECT PK, DLS FROM waybills
WHERE DLS IS NOT NULL
  AND substring(DLS, 1, 3) IN (SELECT substring(code, 2) FROM status_codes WHERE kind = 'closure')"""
VALIDATE_STORED_STATUS_SQL = """
SELECT PK, DLS FROM waybills
WHERE DLS IS NOT NULL
  AND DLS NOT IN ('I', 'UD', 'NA!@#')
  AND DLS NOT IN (SELECT code FROM status_codes WHERE kind = 'closure')
  AND substring(DLS, 1, 3) NOT IN (SELECT substring(code, 2) FROM status_codes WHERE kind = 'closure')"""
AUDIT_STATUS_REFRESH_SQL = STATUS_RULES_SQL + """
SELECT PK, PDJ, ABM, SLT, DLS, DTS, new_DLS, new_DTS FROM derived
WHERE PK IN (SELECT PK FROM audit_keys)"""
EXPORT_STATUS_CELLS_SQL = STATUS_RULES_SQL + """
SELECT encode(PK) AS row_key, 'DLS' AS family, 'CT_COL' AS qualifier, encode(new_DLS) AS value FROM derived
UNION ALL
SELECT encode(PK), 'DTS', 'CT_COL', encode(new_DTS) FROM derived"""
