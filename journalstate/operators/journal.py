"""Analyses of the journals: codes, times, markers, entries and defects.

Searches that the status rules make are native string expressions.  Entry
level analyses split a journal into an array inside its own row and work on
that array with higher-order functions, so per-journal logic (running
maxima, neighbouring gaps, distinct codes) needs no shuffle by waybill; the
only exchange is the final small aggregate by code or day, whose partial
half runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from journalstate.functions import entries as en
from journalstate.functions.clock import REPORT_AS_OF, Clock
from journalstate.functions.journal import (
    code_position,
    code_time_at,
    is_stale,
    last_code_position,
    last_entry_time,
    marker_age_days,
    winning_code,
)
from journalstate.operators.common import keep_computed
from journalstate.rules import StatusRules


def priority_closure_code(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """PK and the best-priority closure code its journal holds (NULL if none)."""
    return waybills.select(rules.key, winning_code(F.col(rules.journal), rules)["code"].alias("code"))


def closure_code_times(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """One row per waybill and held closure code, with the time text at its first occurrence."""
    j = F.col(rules.journal)
    held = F.array(
        *[
            F.when(
                code_position(j, code, rules) > 0,
                F.struct(
                    F.lit(code).alias("code"),
                    F.lit(rank).alias("priority"),
                    code_time_at(j, code_position(j, code, rules), rules).alias("code_time"),
                ),
            )
            for rank, code in enumerate(rules.closure_codes, start=1)
        ]
    )
    return (
        waybills.where(j.isNotNull())
        .select(rules.key, F.explode(F.filter(held, lambda x: x.isNotNull())).alias("h"))
        .select(rules.key, "h.code", "h.priority", "h.code_time")
    )


def last_entry_times(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Time text of each non-NULL journal's last entry by position."""
    j = F.col(rules.journal)
    return waybills.where(j.isNotNull()).select(rules.key, last_entry_time(j, rules).alias("last_time"))


def stale_markers(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """Staleness of the markers as the status (16 characters) and time (10) rules read it."""
    j = F.col(rules.journal)
    return waybills.where(j.isNotNull()).select(
        rules.key,
        is_stale(j, clock.date, rules.status_age_width, rules).alias("stale_status"),
        is_stale(j, clock.date, rules.time_age_width, rules).alias("stale_time"),
    )


def marker_mentions(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Journals mentioning each marker loosely, as a delimited code, and loosely only."""
    j = F.col(rules.journal)
    aggs = []
    for m in rules.marker_codes:
        loose = j.contains(m)
        delimited = code_position(j, m, rules) > 0
        aggs += [
            F.count_if(loose).alias(f"{m}_loose"),
            F.count_if(delimited).alias(f"{m}_delimited"),
            F.count_if(loose & ~delimited).alias(f"{m}_loose_only"),
        ]
    totals = waybills.where(j.isNotNull()).agg(*aggs)
    stack = F.array(
        *[
            F.struct(
                F.lit(m).alias("marker"),
                F.col(f"{m}_loose").alias("loose"),
                F.col(f"{m}_delimited").alias("delimited"),
                F.col(f"{m}_loose_only").alias("loose_only"),
            )
            for m in rules.marker_codes
        ]
    )
    return totals.select(F.inline(stack))


def marker_age_histogram(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """Waybills per marker and marker age in days (10-character read), NULL age its own group."""
    j = F.col(rules.journal)
    ages = F.array(
        *[
            F.when(
                code_position(j, m, rules) > 0,
                F.struct(
                    F.lit(m).alias("marker"),
                    marker_age_days(j, m, clock.date, rules.time_age_width, rules).alias("age_days"),
                ),
            )
            for m in rules.marker_codes
        ]
    )
    return (
        waybills.where(j.isNotNull())
        .select(F.explode(F.filter(ages, lambda x: x.isNotNull())).alias("a"))
        .groupBy("a.marker", "a.age_days")
        .agg(F.count(F.lit(1)).alias("waybills"))
    )


def closure_conflicts(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Journals holding two or more distinct closure codes, by priority and by position."""
    j = F.col(rules.journal)
    first = {c: code_position(j, c, rules) for c in rules.closure_codes}
    held = [F.when(first[c] > 0, F.lit(1)).otherwise(F.lit(0)) for c in rules.closure_codes]
    distinct = held[0]
    for h in held[1:]:
        distinct = distinct + h
    by_first = F.least(*[F.when(first[c] > 0, F.struct(first[c].alias("p"), F.lit(c).alias("c"))) for c in rules.closure_codes])
    by_last = F.greatest(
        *[
            F.when(first[c] > 0, F.struct(last_code_position(j, c, rules).alias("p"), F.lit(c).alias("c")))
            for c in rules.closure_codes
        ]
    )
    staged = waybills.where(j.isNotNull()).select(
        rules.key,
        distinct.alias("distinct_codes"),
        winning_code(j, rules)["code"].alias("by_priority"),
        by_first["c"].alias("first_by_position"),
        by_last["c"].alias("last_by_position"),
    )
    return keep_computed(staged, F.col("distinct_codes") >= 2)


def journal_entries(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """One row per journal entry: position (from 1), text, time, code and station."""
    j = F.col(rules.journal)
    return (
        waybills.select(rules.key, F.posexplode(en.entries(j, rules)).alias("pos", "entry"))
        .select(
            rules.key,
            (F.col("pos") + 1).alias("position"),
            "entry",
            en.entry_time(F.col("entry")).alias("entry_time"),
            en.entry_code(F.col("entry"), rules).alias("code"),
            en.entry_station(F.col("entry"), rules).alias("station"),
        )
    )


def code_frequency(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Entries and distinct waybills per non-NULL code.

    Each journal is reduced to its distinct codes with their counts inside
    the row, so the only shuffle carries (code, partial counts).
    """
    codes = F.filter(en.entry_codes(F.col(rules.journal), rules), lambda c: c.isNotNull())
    per_row = waybills.select(codes.alias("codes")).select(
        F.explode(
            F.transform(
                F.array_distinct("codes"),
                lambda c: F.struct(c.alias("code"), F.size(F.filter("codes", lambda x: x == c)).alias("n")),
            )
        ).alias("c")
    )
    return per_row.groupBy("c.code").agg(
        F.sum("c.n").cast("bigint").alias("entries"), F.count(F.lit(1)).alias("waybills")
    )


def top_codes(waybills: DataFrame, rules: StatusRules, k: int = 10) -> DataFrame:
    """The ``k`` codes with the most entries.

    Counts are exact: code counts aggregate partially on every executor, so
    the shuffle carries one row per code and partition, and an exact answer
    costs no more than a sketch would.
    """
    counts = code_frequency(waybills, rules)
    return counts.orderBy(F.col("entries").desc(), F.col("code")).limit(k).select(
        "code", F.col("entries").cast("double").alias("approx_entries")
    )


def daily_entry_volume(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Entries and distinct waybills per (entry day, code); NULL times and codes left out."""
    items = F.transform(
        en.entries(F.col(rules.journal), rules),
        lambda e: F.struct(F.to_date(en.entry_time(e)).alias("day"), en.entry_code(e, rules).alias("code")),
    )
    kept = F.filter(items, lambda x: x["day"].isNotNull() & x["code"].isNotNull())
    # In order, equal entries of a journal stand together; the first of each run counts the waybill.
    marked = F.transform(
        "items",
        lambda x, i: F.struct(x["day"].alias("day"), x["code"].alias("code"), (~x.eqNullSafe(F.get("items", i - 1))).alias("first")),
    )
    return (
        waybills.select(F.array_sort(kept).alias("items"))
        .select(F.explode_outer(marked).alias("e"))
        .where("e IS NOT NULL")
        .groupBy(F.col("e.day").alias("day"), F.col("e.code").alias("code"))
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if("e.first").alias("waybills"))
    )


def _entry_arrays(waybills: DataFrame, rules: StatusRules, *keep: str) -> DataFrame:
    """Each journal's entries, entry times and codes as array columns.

    The arrays are materialised in their own projection so that lambdas
    reading them by index do not re-split and re-parse the journal.
    """
    with_entries = waybills.select(*keep, en.entries(F.col(rules.journal), rules).alias("es"))
    return with_entries.select(
        *keep,
        "es",
        F.transform("es", en.entry_time).alias("ts"),
        F.transform("es", lambda e: en.entry_code(e, rules)).alias("cs"),
    )


def _seconds_between(start: Column, end: Column) -> Column:
    """Seconds between two zoneless times, whatever the session's time zone."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def late_entries(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Entries whose time is earlier than the latest time written before them.

    The running maximum is built inside the row by doubling: after k passes
    every place holds the latest of the 2**k times up to it.
    """
    arrays = _entry_arrays(waybills, rules, rules.key).select(rules.key, "ts")
    passes = F.sequence(F.lit(0), F.length(F.bin(F.size("ts"))))
    latest = F.aggregate(
        passes,
        F.col("ts"),
        lambda m, k: F.transform(m, lambda t, i: F.greatest(t, F.get(m, i - F.pow(F.lit(2), k).cast("int")))),
    )
    running = arrays.select(rules.key, "ts", latest.alias("latest"))
    flagged = F.transform("ts", lambda t, i: F.struct(t.alias("entry_time"), F.get("latest", i - 1).alias("prior_max")))
    return (
        running.select(rules.key, F.posexplode_outer(flagged).alias("pos", "e"))
        .where(F.col("e.entry_time") < F.col("e.prior_max"))
        .select(
            rules.key,
            (F.col("pos") + 1).alias("position"),
            F.col("e.entry_time").alias("entry_time"),
            _seconds_between(F.col("e.entry_time"), F.col("e.prior_max")).alias("lateness_seconds"),
        )
    )


def entry_gap_stats(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Hours from each entry to the next one, summarised per code of the earlier entry."""
    arrays = _entry_arrays(waybills, rules).select("ts", "cs")
    n = F.size("ts") - 1
    pairs = F.arrays_zip(
        F.slice("cs", 1, F.greatest(n, F.lit(0))).alias("code"),
        F.slice("ts", 1, F.greatest(n, F.lit(0))).alias("t0"),
        F.slice("ts", 2, F.greatest(n, F.lit(0))).alias("t1"),
    )
    seconds = _seconds_between(F.col("g.t0"), F.col("g.t1"))
    return (
        arrays.select(F.explode_outer(pairs).alias("g"))
        .where(F.col("g.t0").isNotNull() & F.col("g.t1").isNotNull() & F.col("g.code").isNotNull())
        .select(F.col("g.code").alias("code"), (seconds / F.lit(3600.0)).alias("hours"))
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("gaps"),
            F.avg("hours").alias("mean_hours"),
            F.min("hours").alias("min_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def _hour_stats(seconds: str) -> list:
    """Mean, min and max of whole seconds, in hours.

    Seconds are aggregated as integers and converted afterwards, so the
    mean does not depend on the order in which partial sums are combined.
    """
    hour = F.lit(3600.0)
    return [
        (F.avg(seconds) / hour).alias("mean_hours"),
        (F.min(seconds) / hour).alias("min_hours"),
        (F.max(seconds) / hour).alias("max_hours"),
    ]


def _station_scans(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Per journal, the array ``v`` of its entries with a readable time and a station, by position."""
    scans = F.transform(
        en.entries(F.col(rules.journal), rules),
        lambda e: F.struct(en.entry_time(e).alias("t"), en.entry_station(e, rules).alias("s")),
    )
    return waybills.select(F.filter(scans, lambda e: e["t"].isNotNull() & e["s"].isNotNull()).alias("v"))


def station_dwell_times(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Hours shipments stay at each station, from consecutive visits in their journals.

    A visit is a run of consecutive entries (by position) at one station,
    counting only entries with a readable time and a station.  A visit's
    dwell runs from its first entry's time to the first entry's time of the
    next visit; each journal's last visit has no end yet and is not counted.
    Dwell is negative where journal times run backwards.  The visits are
    found inside each row with array functions; the only shuffle is the
    final aggregation by station, after partial aggregation, so a busy
    station moves one row per task.
    """
    arrivals = _station_scans(waybills, rules).select(
        F.filter("v", lambda e, i: (i == 0) | (e["s"] != F.get(F.col("v"), i - 1)["s"])).alias("a")
    )
    n = F.size("a") - 1
    stays = F.arrays_zip(
        F.slice("a", 1, F.greatest(n, F.lit(0))).alias("here"),
        F.slice("a", 2, F.greatest(n, F.lit(0))).alias("next"),
    )
    seconds = _seconds_between(F.col("d.here.t"), F.col("d.next.t"))
    return (
        arrivals.select(F.explode_outer(stays).alias("d"))
        .where("d.next IS NOT NULL")
        .select(F.col("d.here.s").alias("station"), seconds.alias("sec"))
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("visits"), *_hour_stats("sec"))
    )


def lane_transit_times(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Hours between stations per (from, to) pair, from consecutive scans in journals.

    Counting only entries with a readable time and a station, a move is a
    pair of consecutive entries (by position) at different stations; its
    transit runs from the last scan at the first station to the first scan
    at the next, negative where journal times run backwards.  Pairs are
    formed inside each row; the only shuffle is the aggregation by lane,
    after partial aggregation.
    """
    n = F.size("v") - 1
    steps = F.arrays_zip(
        F.slice("v", 1, F.greatest(n, F.lit(0))).alias("here"),
        F.slice("v", 2, F.greatest(n, F.lit(0))).alias("next"),
    )
    seconds = _seconds_between(F.col("m.here.t"), F.col("m.next.t"))
    return (
        _station_scans(waybills, rules)
        .select(F.explode_outer(steps).alias("m"))
        .where(F.col("m.here.s") != F.col("m.next.s"))
        .select(F.col("m.here.s").alias("from_station"), F.col("m.next.s").alias("to_station"), seconds.alias("sec"))
        .groupBy("from_station", "to_station")
        .agg(F.count(F.lit(1)).alias("moves"), *_hour_stats("sec"))
    )


JOURNAL_ISSUES = ("empty", "trailing_bar", "bad_time", "short_entry", "lower_case_code", "out_of_order")


def journal_issues(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """Each defective journal with its list of issues (in a fixed order).

    Out of order means some time is earlier than an earlier non-NULL time,
    which holds exactly when two neighbouring non-NULL times descend.
    """
    j = F.col(rules.journal)
    present = waybills.where(j.isNotNull() & (j != F.lit(rules.sentinel)))
    arrays = _entry_arrays(present, rules, rules.key, rules.journal).select(
        rules.key,
        rules.journal,
        F.zip_with("es", "ts", lambda e, t: F.struct(e.alias("e"), t.alias("t"))).alias("et"),
        F.filter("cs", lambda c: c.isNotNull()).alias("cs"),
        F.filter("ts", lambda t: t.isNotNull()).alias("known"),
    )
    delim = rules.field_delimiter
    non_empty = F.filter("et", lambda x: F.length(x["e"]) > 0)
    k = F.size("known") - 1
    checks = {
        "empty": j == F.lit(""),
        "trailing_bar": j.endswith(rules.entry_delimiter),
        "bad_time": F.exists(non_empty, lambda x: x["t"].isNull()),
        "short_entry": F.exists(
            non_empty,
            lambda x: (F.length(x["e"]) - F.length(F.replace(x["e"], F.lit(delim), F.lit("")))) < 2 * len(delim),
        ),
        "lower_case_code": F.exists("cs", lambda c: c.rlike("[a-z]")),
        "out_of_order": F.exists(
            F.zip_with(
                F.slice("known", 1, F.greatest(k, F.lit(0))), F.slice("known", 2, F.greatest(k, F.lit(0))), lambda a, b: b < a
            ),
            lambda x: x,
        ),
    }
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull()
    )
    return keep_computed(arrays.select(rules.key, rules.journal, issues.alias("issues")), F.size("issues") > 0)


def journal_quality_report(issues: DataFrame) -> DataFrame:
    """Waybills per issue, from the output of ``journal_issues``."""
    return issues.select(F.explode("issues").alias("issue")).groupBy("issue").agg(F.count(F.lit(1)).alias("waybills"))


def journal_length_quantiles(waybills: DataFrame, rules: StatusRules, accuracy: int = 10_000) -> DataFrame:
    """Approximate length quantiles (rank error at most 1/accuracy) and the exact maximum."""
    lengths = waybills.where(F.col(rules.journal).isNotNull()).select(F.length(rules.journal).alias("n"))
    qs = [0.5, 0.9, 0.99]
    summary = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("p"), F.max("n").alias("mx"))
    rows = F.array(
        *[F.struct(F.lit(q).alias("q"), F.col("p")[i].alias("chars")) for i, q in enumerate(qs)],
        F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("chars")),
    )
    return summary.select(F.inline(rows)).select("q", F.col("chars").cast("int").alias("chars"))


# Reference SQL (DuckDB) for the journal analyses.

# Journal entries: pieces between bars, empty pieces kept, numbered from 1.
ENTRIES_SQL = """
WITH pieces AS (
  SELECT PK, unnest(string_split(PDJ, '|')) AS entry, generate_subscripts(string_split(PDJ, '|'), 1) AS position
  FROM waybills WHERE PDJ IS NOT NULL AND PDJ <> 'NA!@#'),
entries AS (
  SELECT PK, CAST(position AS INTEGER) AS position, entry,
    CASE WHEN regexp_full_match(substring(entry, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(substring(entry, 1, 19), '%Y-%m-%d %H:%M:%S') END AS entry_time,
    CASE WHEN strpos(entry, '~') > 0 THEN split_part(entry, '~', 2) END AS code,
    CASE WHEN len(string_split(entry, '~')) >= 3 THEN string_split(entry, '~')[3] END AS station
  FROM pieces)
"""
JOURNAL_ENTRIES_SQL = ENTRIES_SQL + "SELECT PK, position, entry, entry_time, code, station FROM entries"
CODE_FREQUENCY_SQL = ENTRIES_SQL + """
SELECT code, count(*) AS entries, count(DISTINCT PK) AS waybills FROM entries WHERE code IS NOT NULL GROUP BY code"""
APPROX_TOP_CODES_SQL = ENTRIES_SQL + """
SELECT code, CAST(count(*) AS DOUBLE) AS approx_entries FROM entries WHERE code IS NOT NULL
GROUP BY code ORDER BY count(*) DESC, code LIMIT 10"""
DAILY_ENTRY_VOLUME_SQL = ENTRIES_SQL + """
SELECT CAST(entry_time AS DATE) AS day, code, count(*) AS entries, count(DISTINCT PK) AS waybills
FROM entries WHERE entry_time IS NOT NULL AND code IS NOT NULL GROUP BY 1, 2"""
LATE_ENTRIES_SQL = ENTRIES_SQL + """
, ranked AS (
  SELECT PK, position, entry_time,
    max(entry_time) OVER (PARTITION BY PK ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM entries)
SELECT PK, position, entry_time, CAST(date_diff('second', entry_time, prior_max) AS BIGINT) AS lateness_seconds
FROM ranked WHERE entry_time < prior_max"""
ENTRY_GAP_STATS_SQL = ENTRIES_SQL + """
, pairs AS (
  SELECT code, entry_time AS t0,
    lead(entry_time) OVER (PARTITION BY PK ORDER BY position) AS t1
  FROM entries)
SELECT code, count(*) AS gaps,
  avg(date_diff('second', t0, t1) / 3600.0) AS mean_hours,
  min(date_diff('second', t0, t1) / 3600.0) AS min_hours,
  max(date_diff('second', t0, t1) / 3600.0) AS max_hours
FROM pairs WHERE t0 IS NOT NULL AND t1 IS NOT NULL AND code IS NOT NULL GROUP BY code"""
STATION_DWELL_TIMES_SQL = """
WITH numbered AS (
  SELECT row_number() OVER () AS rid, PDJ FROM waybills WHERE PDJ IS NOT NULL AND PDJ <> 'NA!@#'),
pieces AS (
  SELECT rid, unnest(string_split(PDJ, '|')) AS entry, generate_subscripts(string_split(PDJ, '|'), 1) AS position
  FROM numbered),
scans AS (
  SELECT rid, position,
    CASE WHEN regexp_full_match(substring(entry, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(substring(entry, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t,
    CASE WHEN len(string_split(entry, '~')) >= 3 THEN string_split(entry, '~')[3] END AS station
  FROM pieces),
valid AS (SELECT * FROM scans WHERE t IS NOT NULL AND station IS NOT NULL),
marked AS (SELECT *, lag(station) OVER (PARTITION BY rid ORDER BY position) AS prev_station FROM valid),
arrivals AS (SELECT * FROM marked WHERE prev_station IS NULL OR prev_station <> station),
stays AS (SELECT station, t AS t0, lead(t) OVER (PARTITION BY rid ORDER BY position) AS t1 FROM arrivals)
SELECT station, count(*) AS visits,
  avg(date_diff('second', t0, t1)) / 3600.0 AS mean_hours,
  min(date_diff('second', t0, t1)) / 3600.0 AS min_hours,
  max(date_diff('second', t0, t1)) / 3600.0 AS max_hours
FROM stays WHERE t1 IS NOT NULL GROUP BY station"""
LANE_TRANSIT_TIMES_SQL = """
WITH numbered AS (
  SELECT row_number() OVER () AS rid, PDJ FROM waybills WHERE PDJ IS NOT NULL AND PDJ <> 'NA!@#'),
pieces AS (
  SELECT rid, unnest(string_split(PDJ, '|')) AS entry, generate_subscripts(string_split(PDJ, '|'), 1) AS position
  FROM numbered),
scans AS (
  SELECT rid, position,
    CASE WHEN regexp_full_match(substring(entry, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(substring(entry, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t,
    CASE WHEN len(string_split(entry, '~')) >= 3 THEN string_split(entry, '~')[3] END AS station
  FROM pieces),
steps AS (
  SELECT station, t,
    lag(station) OVER (PARTITION BY rid ORDER BY position) AS from_station,
    lag(t) OVER (PARTITION BY rid ORDER BY position) AS t0
  FROM scans WHERE t IS NOT NULL AND station IS NOT NULL)
SELECT from_station, station AS to_station, count(*) AS moves,
  avg(date_diff('second', t0, t)) / 3600.0 AS mean_hours,
  min(date_diff('second', t0, t)) / 3600.0 AS min_hours,
  max(date_diff('second', t0, t)) / 3600.0 AS max_hours
FROM steps WHERE from_station IS NOT NULL AND from_station <> station GROUP BY 1, 2"""
JOURNAL_QUALITY_REPORT_SQL = ENTRIES_SQL + """
, ordered AS (
  SELECT PK, entry, entry_time, code,
    max(entry_time) OVER (PARTITION BY PK ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM entries),
per_journal AS (
  SELECT PK,
    bool_or(entry <> '' AND entry_time IS NULL) AS bad_time,
    bool_or(entry <> '' AND length(entry) - length(replace(entry, '~', '')) < 2) AS short_entry,
    bool_or(coalesce(regexp_matches(code, '[a-z]'), false)) AS lower_case_code,
    bool_or(coalesce(entry_time < prior_max, false)) AS out_of_order
  FROM ordered GROUP BY PK),
issues AS (
  SELECT 'empty' AS issue, PK FROM waybills WHERE PDJ = ''
  UNION ALL SELECT 'trailing_bar', PK FROM waybills WHERE PDJ <> 'NA!@#' AND ends_with(PDJ, '|')
  UNION ALL SELECT 'bad_time', PK FROM per_journal WHERE bad_time
  UNION ALL SELECT 'short_entry', PK FROM per_journal WHERE short_entry
  UNION ALL SELECT 'lower_case_code', PK FROM per_journal WHERE lower_case_code
  UNION ALL SELECT 'out_of_order', PK FROM per_journal WHERE out_of_order)
SELECT issue, count(DISTINCT PK) AS waybills FROM issues GROUP BY issue"""

# Delimited closure codes held by each journal, with first and last positions.
HELD_CODES_SQL = """
WITH closure AS (SELECT code, priority FROM status_codes WHERE kind = 'closure'),
held AS (
  SELECT w.PK, w.PDJ, c.code, c.priority, instr(w.PDJ, '~' || c.code || '~') AS first_pos,
    length(w.PDJ) - instr(reverse(w.PDJ), reverse('~' || c.code || '~')) - length(c.code) AS last_pos
  FROM waybills w JOIN closure c ON instr(w.PDJ, '~' || c.code || '~') > 0)
"""
PRIORITY_CLOSURE_CODE_SQL = HELD_CODES_SQL + """
SELECT w.PK, h.code FROM waybills w
LEFT JOIN (SELECT PK, arg_min(code, priority) AS code FROM held GROUP BY PK) h ON h.PK = w.PK"""
CLOSURE_CODE_TIMES_SQL = HELD_CODES_SQL + """
, starts AS (SELECT PK, PDJ, code, priority, first_pos - 19 AS s, length(PDJ) AS n FROM held),
pos AS (SELECT *, CASE WHEN s > 0 THEN s WHEN s = 0 THEN 1 ELSE n + s + 1 END AS p FROM starts)
SELECT PK, code, CAST(priority AS INTEGER) AS priority,
  substring(PDJ, greatest(p, 1), greatest(p + 16 - greatest(p, 1), 0)) AS code_time FROM pos"""
CLOSURE_CONFLICTS_SQL = HELD_CODES_SQL + """
SELECT PK, CAST(count(*) AS INTEGER) AS distinct_codes, arg_min(code, priority) AS by_priority,
  arg_min(code, first_pos) AS first_by_position, arg_max(code, last_pos) AS last_by_position
FROM held GROUP BY PK HAVING count(*) >= 2"""
LAST_ENTRY_TIME_SQL = """
SELECT PK, substring(string_split(PDJ, '|')[-1], 1, 16) AS last_time FROM waybills WHERE PDJ IS NOT NULL"""
MARKER_MENTIONS_SQL = """
SELECT m.code AS marker,
  count(*) FILTER (WHERE contains(w.PDJ, m.code)) AS loose,
  count(*) FILTER (WHERE contains(w.PDJ, '~' || m.code || '~')) AS delimited,
  count(*) FILTER (WHERE contains(w.PDJ, m.code) AND NOT contains(w.PDJ, '~' || m.code || '~')) AS loose_only
FROM waybills w, (SELECT code FROM status_codes WHERE kind = 'marker') m
WHERE w.PDJ IS NOT NULL GROUP BY m.code"""

# The marker date slices of the ageing test, with the report clock.
MARKER_SLICES_SQL = """
WITH clock AS (SELECT DATE '{as_of_date}' AS as_of),
starts AS (
  SELECT w.PK, w.PDJ, m.code AS marker, instr(w.PDJ, '~' || m.code || '~') AS i,
    instr(w.PDJ, '~' || m.code || '~') - 19 AS s, length(w.PDJ) AS n
  FROM waybills w, (SELECT code FROM status_codes WHERE kind = 'marker') m WHERE w.PDJ IS NOT NULL),
pos AS (SELECT *, CASE WHEN s > 0 THEN s WHEN s = 0 THEN 1 ELSE n + s + 1 END AS p FROM starts),
texts AS (
  SELECT PK, marker, i,
    substring(PDJ, greatest(p, 1), greatest(p + 16 - greatest(p, 1), 0)) AS t16,
    substring(PDJ, greatest(p, 1), greatest(p + 10 - greatest(p, 1), 0)) AS t10
  FROM pos),
ages AS (
  SELECT PK, marker, i,
    date_diff('day', CASE WHEN regexp_full_match(t16, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?', 's')
      THEN try_strptime(substring(t16, 1, 10), '%Y-%m-%d')::DATE END, (SELECT as_of FROM clock)) AS age16,
    date_diff('day', CASE WHEN regexp_full_match(t10, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?', 's')
      THEN try_strptime(substring(t10, 1, 10), '%Y-%m-%d')::DATE END, (SELECT as_of FROM clock)) AS age10
  FROM texts)
""".format(as_of_date=REPORT_AS_OF[:10])
STALE_MARKERS_SQL = MARKER_SLICES_SQL + """
SELECT PK, bool_or(coalesce(age16 > 45, false)) AS stale_status, bool_or(coalesce(age10 > 45, false)) AS stale_time
FROM ages GROUP BY PK"""
MARKER_AGE_HISTOGRAM_SQL = MARKER_SLICES_SQL + """
SELECT marker, CAST(age10 AS INTEGER) AS age_days, count(*) AS waybills FROM ages WHERE i > 0 GROUP BY 1, 2"""
