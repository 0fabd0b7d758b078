"""Day-by-day replay: apply each day's cell changes, then refresh.

The state starts as the wide table.  For each day the cells whose version
falls on that day (on or before it, for the first day) are merged in and the
result is refreshed with the clock at noon of that day.  Each day starts from
the previous day's written result, so lineage never grows, and a rerun resumes
after the last recorded day.  Earlier results are kept.

A refresh rewrites two short columns, and few rows get cells on a day.  So the
table and the dated changes of each key are laid out once, side by side, and a
day writes only its status columns, in the same buckets: it reads both without
moving a row between tasks.  The whole table is written after the last day.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from journalstate.functions.clock import resolve_clock
from journalstate.operators.cells import MILLIS_PER_DAY, cell_versions, is_counted
from journalstate.operators.merge import BESIDE, cell_sides, merge_tagged
from journalstate.operators.status import refresh_rows
from journalstate.rules import WAYBILL_FAMILIES, StatusRules
from journalstate.sources.storage import (
    attempt_location,
    read_buckets,
    read_or_record_manifest,
    read_progress,
    record_progress,
    write_buckets,
)
from journalstate.sources.tables import CELL_SCHEMA, WAYBILL_SCHEMA, read_table, string_schema

REFRESH_TIME = dt.time(12, 0, 0)


def _day_number(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def _with_dated_changes(table: DataFrame, cells: DataFrame, rules: StatusRules, first: int, last: int) -> DataFrame:
    """The table as the first day's cells leave it, and beside each key its newest cells of every later day.

    ``since`` is the day from which the key is in the table.
    """
    start = cell_sides(table, cells.where(F.col("version") < (first + 1) * MILLIS_PER_DAY), rules)
    later = F.col("version").between((first + 1) * MILLIS_PER_DAY, (last + 1) * MILLIS_PER_DAY - 1)
    versions = cell_versions(cells.where(later & is_counted(WAYBILL_FAMILIES, rules)), WAYBILL_FAMILIES, rules)
    day = F.floor(F.coalesce(*[F.col(f)["version"] for f in WAYBILL_FAMILIES]) / MILLIS_PER_DAY).cast("int")
    daily = versions.groupBy(rules.key, day.alias("day")).agg(*[F.max(f).alias(f) for f in WAYBILL_FAMILIES])
    dated = daily.groupBy(rules.key).agg(
        F.min("day").alias("added"),
        F.collect_list(F.struct("day", *WAYBILL_FAMILIES)).alias("changes"),
        F.lit(BESIDE).alias("__side"),
    )
    sides = start.withColumn("first", F.lit(first)).unionByName(dated, allowMissingColumns=True)
    merged = merge_tagged(sides, WAYBILL_FAMILIES, rules, unique_changes=True, beside=("first", "added", "changes"))
    return merged.select(rules.key, *WAYBILL_FAMILIES, F.coalesce("first", "added").alias("since"), "changes")


def _changed(family: str, before: Column, first: int, last: int) -> Column:
    """The value of ``family`` after its newest change of the days ``first`` to ``last``, or ``before`` without one."""
    dated = F.filter("changes", lambda c: c["day"].between(first, last))
    newest = F.array_max(F.transform(dated, lambda c: c[family]))
    return F.when(newest.isNotNull(), newest["value"]).otherwise(before).alias(family)


def _on_day(laid: DataFrame, statuses: DataFrame | None, rules: StatusRules, first: int, day: int, refreshed: bool) -> DataFrame:
    """The table on ``day``, with the stored statuses that the day's cells leave or, if ``refreshed``, its own."""
    derived = (rules.status, rules.status_time)
    rows = laid.where(F.col("since") <= day)
    stored = {f: F.col(f) for f in derived}
    if statuses is not None:
        stored = {f: F.col(f"stored_{f}") for f in derived}
        held = statuses.select(rules.key, *[F.col(f).alias(f"stored_{f}") for f in derived])
        rows = rows.join(held.hint("merge"), rules.key, "left")
    if not refreshed:
        stored = {f: _changed(f, stored[f], day, day) for f in derived}
    others = {f: _changed(f, F.col(f), first, day) for f in WAYBILL_FAMILIES if f not in derived}
    return rows.select(rules.key, *[(others | stored)[f].alias(f) for f in WAYBILL_FAMILIES])


def backfill_daily_refresh(
    spark: SparkSession,
    waybills: str,
    cells: str,
    run: str,
    rules: StatusRules,
    first_day: dt.date,
    last_day: dt.date,
    max_days: int | None = None,
) -> DataFrame | None:
    """Replay ``first_day`` .. ``last_day``; returns the final state once complete."""
    done = read_progress(spark, run)
    manifest = read_or_record_manifest(
        spark, run, {"waybills": waybills, "cells": cells, "first_day": str(first_day), "last_day": str(last_day)}, done
    )
    day = dt.date.fromisoformat(manifest["first_day"])
    last = dt.date.fromisoformat(manifest["last_day"])
    table = read_table(spark, waybills, WAYBILL_SCHEMA)
    if last < day:
        return table
    first_number, last_number = _day_number(day), _day_number(last)
    changes = _with_dated_changes(table, read_table(spark, cells, CELL_SCHEMA), rules, first_number, last_number)
    if "laid-out" not in done:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        path = attempt_location(run, "laid-out")
        write_buckets(changes, path, rules.key, buckets)
        done["laid-out"] = json.dumps({"path": path, "buckets": buckets})
        record_progress(spark, run, "laid-out", {"path": path, "buckets": buckets})
    layout = json.loads(done["laid-out"])
    buckets = layout["buckets"]
    laid = read_buckets(spark, layout["path"], changes.schema, rules.key, buckets)
    status_schema = string_schema((rules.key, rules.status, rules.status_time))
    statuses = None
    processed = 0
    while day <= last:
        unit = f"statuses-{day.isoformat()}"
        if unit not in done:
            if max_days is not None and processed >= max_days:
                return None
            state = _on_day(laid, statuses, rules, first_number, _day_number(day), refreshed=False)
            refreshed = refresh_rows(state, rules, resolve_clock(dt.datetime.combine(day, REFRESH_TIME)))
            path = attempt_location(run, unit)
            write_buckets(refreshed.select(*status_schema.names), path, rules.key, buckets)
            record_progress(spark, run, unit, {"path": path})
            done[unit] = json.dumps({"path": path})
            processed += 1
        statuses = read_buckets(spark, json.loads(done[unit])["path"], status_schema, rules.key, buckets)
        day += dt.timedelta(days=1)
    if "table" not in done:
        path = attempt_location(run, "table")
        _on_day(laid, statuses, rules, first_number, last_number, refreshed=True).write.parquet(path)
        record_progress(spark, run, "table", {"path": path})
        done["table"] = json.dumps({"path": path})
    return read_table(spark, json.loads(done["table"])["path"], WAYBILL_SCHEMA)
