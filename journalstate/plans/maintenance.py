"""Jobs that put the wide table right: roll back, repair, archive.

Each writes a new table and leaves its input as it is.  Rows that a job takes
out or changes beyond recognition are written to a side table first.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StructField, StructType

from journalstate.functions.clock import resolve_clock
from journalstate.operators.closing import closed_long_ago
from journalstate.operators.history import restored_values
from journalstate.operators.repair import merge_same_waybill, repair_journals, rows_to_repair, shared_keys
from journalstate.plans.layout import lay_out_with, read_keyed_table, with_key_ranges, write_keyed_table
from journalstate.rules import StatusRules
from journalstate.sources.storage import (
    assert_new_location,
    attempt_location,
    read_or_record_manifest,
    read_progress,
    record_progress,
    staged,
)
from journalstate.sources.tables import WAYBILL_SCHEMA, read_table


def rollback_refresh(spark: SparkSession, table: str, cells: DataFrame, output: str, moment: dt.datetime, rules: StatusRules) -> DataFrame:
    """Write the table with status and status time as they were at ``moment``; return it.

    Only values written since then change.  Rolling the result back again to
    the same moment changes nothing.
    """
    assert_new_location(output, [table])
    rows = read_table(spark, table, WAYBILL_SCHEMA)
    laid = lay_out_with(rows, restored_values(cells, moment, rules), rules.key)
    for family in (rules.status, rules.status_time):
        earlier = F.col("change")[family]
        laid = laid.withColumn(family, F.when(earlier.isNotNull(), earlier["value"]).otherwise(F.col(family)))
    write_keyed_table(laid.drop("change"), output, rules.key, check_keys=False, already_ranged=True)
    return read_keyed_table(spark, output, rows.columns)


def repair_waybill_keys(spark: SparkSession, table: str, output: str, rules: StatusRules) -> DataFrame:
    """Write the table with every waybill under its key without blanks; return it.

    Rows of the same waybill become one.  Their originals are kept, with the
    clean key, in ``merged_originals`` beside the repaired ``table``.
    """
    assert_new_location(output, [table])
    rows = read_table(spark, table, WAYBILL_SCHEMA)
    shared = staged(shared_keys(rows, rules), "shared-keys")
    merged = staged(merge_same_waybill(shared, rules), "merged-waybills")
    originals = shared.join(merged.where("merged_rows > 1").select(F.col(rules.key).alias("clean")), "clean", "left_semi")
    originals.write.mode("errorifexists").parquet(f"{output}/merged_originals")
    others = rows.join(shared.select(rules.key), rules.key, "left_anti")
    write_keyed_table(others.unionByName(merged.drop("merged_rows")), f"{output}/table", rules.key)
    return read_keyed_table(spark, f"{output}/table", rows.columns)


def repair_waybill_journals(spark: SparkSession, table: str, codes: list[str], output: str, rules: StatusRules) -> DataFrame:
    """Write the table with repaired journals; return it.

    The old journals of changed rows are kept in ``old_journals`` beside the
    repaired ``table``.  Rows are repaired once they are in their key range, so
    that the sampling for the ranges reads them as they are.
    """
    assert_new_location(output, [table])
    rows = read_table(spark, table, WAYBILL_SCHEMA)
    repaired = repair_journals(with_key_ranges(rows, rules.key), codes, rules)
    write_keyed_table(repaired, f"{output}/table", rules.key, already_ranged=True)
    rows_to_repair(rows, codes, rules).write.mode("errorifexists").parquet(f"{output}/old_journals")
    return read_keyed_table(spark, f"{output}/table", rows.columns)


def archive_closed(
    spark: SparkSession, table: str, run: str, rules: StatusRules, as_of=None, keep_days: int = 60, max_units: int | None = None
) -> tuple[DataFrame, DataFrame] | None:
    """Move waybills that closed more than ``keep_days`` days ago into an archive.

    Returns (archived, remaining) once both tables are complete.  The archive,
    grouped by closing month, is written and recorded first.  The remaining
    table then leaves out exactly the keys that the written archive holds, so a
    stop at any point loses no row, and a restart under the same ``run`` goes on
    with the clock of the first start.  ``max_units`` limits how many of the
    two tables this call writes.
    """
    assert_new_location(run, [table])
    rows = read_table(spark, table, WAYBILL_SCHEMA)
    done = read_progress(spark, run)
    started = json.loads(done["manifest"])["as_of"] if "manifest" in done else None
    clock = resolve_clock(as_of if as_of is not None or started is None else started)
    manifest = {"table": table, "as_of": clock.as_of.isoformat(sep=" "), "keep_days": keep_days}
    if read_or_record_manifest(spark, run, manifest, done)["as_of"] != manifest["as_of"]:
        raise ValueError("a restarted archive run must keep the clock of its first start")
    left = 2 if max_units is None else max_units

    def archived() -> DataFrame:
        schema = StructType([*WAYBILL_SCHEMA.fields, StructField("closed_on", DateType())])
        return read_table(spark, done["archive"], schema).select(*schema.fieldNames())

    def write_archive(path: str) -> None:
        due = closed_long_ago(rows, rules, clock, keep_days)
        by_month = due.withColumn("closing_month", F.date_format("closed_on", "yyyy-MM"))
        # A month is shared by up to 16 tasks, and so has up to 16 files.
        spread = by_month.repartition("closing_month", F.pmod(F.xxhash64(rules.key), F.lit(16)))
        spread.write.mode("errorifexists").partitionBy("closing_month").parquet(path)

    def write_remaining(path: str) -> None:
        gone = archived().select(rules.key, F.lit(True).alias("archived"))
        laid = lay_out_with(rows, gone, rules.key).where("change IS NULL").drop("change")
        write_keyed_table(laid, path, rules.key, check_keys=False, already_ranged=True)

    for unit, write in (("archive", write_archive), ("remaining", write_remaining)):
        if unit in done:
            done[unit] = json.loads(done[unit])["path"]
            continue
        if left == 0:
            return None
        path = attempt_location(run, unit)
        write(path)
        record_progress(spark, run, unit, {"path": path})
        done[unit] = path
        left -= 1
    return archived(), read_keyed_table(spark, done["remaining"], rows.columns)
