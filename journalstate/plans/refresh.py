"""The refresh job: rewrite status and status time on every row.

``refresh_table`` is one plan: a scan with an explicit all-string schema,
one range shuffle for the key-range layout, one projection that computes both
values from the same snapshot and clock, and one write to a new folder.

``refresh_table_resumable`` splits the same work into key ranges that are
written and recorded one by one, so a stopped run resumes where it stopped
with the clock recorded at its first start, and the table is published
only when every range is in place.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from journalstate.functions.clock import resolve_clock
from journalstate.operators.status import refresh_rows
from journalstate.plans.layout import RANGE_COLUMN, read_keyed_table, with_key_ranges, write_keyed_table
from journalstate.rules import StatusRules
from journalstate.sources.storage import (
    assert_new_location,
    attempt_location,
    read_or_record_manifest,
    read_progress,
    record_progress,
)
from journalstate.sources.tables import WAYBILL_SCHEMA, read_table


def refresh_table(
    spark: SparkSession,
    source: str,
    output: str,
    rules: StatusRules,
    as_of,
    ranges: int = 5,
) -> DataFrame:
    """Refresh the table at ``source`` into ``output``; returns the written table."""
    assert_new_location(output, [source])
    clock = resolve_clock(as_of)
    table = read_table(spark, source, WAYBILL_SCHEMA)
    # Laid out first: finding the ranges samples the rows, which would derive each status twice.
    laid = with_key_ranges(table, rules.key, ranges)
    write_keyed_table(refresh_rows(laid, rules, clock), output, rules.key, already_ranged=True)
    return read_keyed_table(spark, output, table.columns)


def refresh_table_resumable(
    spark: SparkSession,
    source: str,
    run: str,
    rules: StatusRules,
    as_of=None,
    ranges: int = 5,
    max_units: int | None = None,
) -> DataFrame | None:
    """Refresh ``source`` range by range under the run folder ``run``.

    The first start records the clock and lays the raw rows out by key range,
    so the source is shuffled once whatever its order.  Each range is then
    derived from its own files and committed; a restart skips the ranges
    already committed.  ``max_units`` bounds how many ranges this call writes
    (None: all); the published table is returned once complete, otherwise None.
    """
    assert_new_location(run, [source])
    table = read_table(spark, source, WAYBILL_SCHEMA)
    done = read_progress(spark, run)
    started = json.loads(done["manifest"])["as_of"] if "manifest" in done else None
    clock = resolve_clock(as_of if as_of is not None or started is None else started)
    manifest = {"source": source, "as_of": clock.as_of.isoformat(sep=" "), "ranges": ranges}
    if read_or_record_manifest(spark, run, manifest, done)["as_of"] != manifest["as_of"]:
        raise ValueError("a restarted refresh must keep the clock of its first start")
    if "laid-out" not in done:
        path = attempt_location(run, "laid-out")
        write_keyed_table(table, path, rules.key, ranges)
        record_progress(spark, run, "laid-out", {"path": path})
        done["laid-out"] = json.dumps({"path": path})
    schema = StructType([*table.schema.fields, StructField(RANGE_COLUMN, IntegerType())])
    laid = spark.read.schema(schema).parquet(json.loads(done["laid-out"])["path"])
    written = 0
    for i in range(1, ranges + 1):
        unit = f"range-{i}"
        if unit in done:
            continue
        if max_units is not None and written >= max_units:
            return None
        part = laid.where(F.col(RANGE_COLUMN) == i).drop(RANGE_COLUMN)
        path = attempt_location(run, unit)
        refresh_rows(part, rules, clock).sortWithinPartitions(rules.key).write.mode("errorifexists").parquet(path)
        record_progress(spark, run, unit, {"path": path})
        done[unit] = json.dumps({"path": path})
        written += 1
    if "published" not in done:
        record_progress(spark, run, "published", {"ranges": ranges})
    paths = [json.loads(done[f"range-{i}"])["path"] for i in range(1, ranges + 1)]
    return spark.read.schema(WAYBILL_SCHEMA).parquet(*paths).select(*table.columns)
