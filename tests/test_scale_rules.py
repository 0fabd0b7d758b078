"""Laws that hold at any size, layout and setting: slices, clocks, long journals, key checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window, functions as F

from journalstate.functions.clock import resolve_clock
from journalstate.operators import cells as cl
from journalstate.operators import journal as jn
from journalstate.operators import merge as mg
from journalstate.operators import status as st
from journalstate.operators.common import ordered_lag
from journalstate.plans.copy import copy_table, copy_table_resumable
from journalstate.plans.exports import split_waybill_keys
from journalstate.rules import StatusRules, rules_from_status_codes
from journalstate.sources.storage import new_location
from journalstate.sources.tables import CELL_SCHEMA, WAYBILL_SCHEMA
from journalstate.streaming import cells as stream
from tests.compare import rows

RULES = StatusRules()


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_lag_over_slices_equals_a_window(spark, reuse):
    table = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), (F.col("id") % 5000).cast("string"))).alias("k"),
        F.xxhash64("id").alias("at"), (F.col("id") % 7).alias("v"), F.col("id").alias("extra"),
    )
    own = Window.partitionBy("k").orderBy("at", "v")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = ordered_lag(table, "k", ["at", "v"], "v", "previous", 16)
        want = table.withColumn("previous", F.lag("v").over(own))
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and got.count() == 300_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def _journals(spark, journals):
    return spark.createDataFrame([(str(i), j) for i, j in enumerate(journals)], "PK string, PDJ string")


def test_volume_and_late_entries_match_a_plain_loop(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    journals, volume, late = [], {}, set()
    for i, n in enumerate([1, 2, 3, 7, 8, 9, 400]):
        entries = [(start + dt.timedelta(minutes=rng.randrange(5000)), rng.choice(["A001", "B002"])) for _ in range(n)]
        journals.append("|".join(f"{t}~{c}~DEL" for t, c in entries))
        for at, (t, code) in enumerate(entries):
            volume.setdefault((t.date(), code), []).append(i)
            latest = max((x for x, _ in entries[:at]), default=t)
            if t < latest:
                late.add((str(i), at + 1, t, int((latest - t).total_seconds())))
    table = _journals(spark, [*journals, None, "", "NA!@#", "no time~A001~DEL"])
    got = {(r["day"], r["code"]): (r["entries"], r["waybills"]) for r in jn.daily_entry_volume(table, RULES).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in volume.items()}
    assert {tuple(r) for r in jn.late_entries(table, RULES).collect()} == late


def test_time_differences_ignore_the_session_zone(spark):
    table = _journals(spark, ["2024-03-10 03:30:00~A001~DEL|2024-03-10 02:30:00~B002~BOM"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert jn.late_entries(table, RULES).first()["lateness_seconds"] == 3600
        assert jn.entry_gap_stats(table, RULES).first()["mean_hours"] == -1
        assert jn.station_dwell_times(table, RULES).first()["mean_hours"] == -1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_well_formed_rows_pass_unchanged(spark):
    table = spark.createDataFrame([("58800000001", "a"), ("58800000001 ", "b"), ("5880000000x", "c"), (None, "d")], "PK string, PDJ string")
    clean, bad = split_waybill_keys(spark, table, new_location(spark, "test-keys"), RULES)
    assert clean.columns == table.columns and [tuple(r) for r in clean.collect()] == [("58800000001", "a")]
    assert {(r["PK"], r["trimmed"], r["clash"]) for r in bad.collect()} == {
        ("58800000001 ", "58800000001", True), ("5880000000x", "5880000000x", False), (None, None, False)
    }


def test_status_codes_are_never_replaced_by_built_in_ones(spark):
    codes = spark.createDataFrame([("X001", "transit", None, "moving")], "code string, kind string, priority int, label string")
    with pytest.raises(ValueError):
        rules_from_status_codes(codes)


@pytest.mark.parametrize("copy", [copy_table, copy_table_resumable])
@pytest.mark.parametrize("source", [[(None, "x", None)], [("1", "x", None), ("1", "NA!@#", None)], [("1", "x", None), ("1", None, "y")]])
def test_copy_refuses_null_and_repeated_source_keys(spark, copy, source):
    at = new_location(spark, "test-copy-keys")
    table = spark.createDataFrame(source, "PK string, ALK string, SRT string")
    for name in WAYBILL_SCHEMA.fieldNames():
        if name not in table.columns:
            table = table.withColumn(name, F.lit(None).cast("string"))
    table.select(*WAYBILL_SCHEMA.fieldNames()).write.parquet(f"{at}/source")
    spark.createDataFrame([("9", None, None, None)], "PK string, ALK string, SRT string, SRJ string").write.parquet(f"{at}/target")
    with pytest.raises((PySparkException, ValueError)):
        copy(spark, f"{at}/source", f"{at}/target", f"{at}/out", RULES).collect()


def _cells(spark, files):
    """Made-up cells, one file for each list of (key, family, version, value)."""
    at = new_location(spark, "test-cells")
    for cells in files:
        data = [(bytearray(k, "utf8"), f, "CT_COL", v, bytearray(x, "utf8")) for k, f, v, x in cells]
        spark.createDataFrame(data, CELL_SCHEMA).coalesce(1).write.mode("append").parquet(at)
    return at


def test_many_small_batches_equal_one_and_keep_their_clock(spark, monkeypatch):
    monkeypatch.setattr(stream, "FOLD_EVERY", 2)
    base = spark.createDataFrame([(str(k), None, "a", None, None, None, None, None, None) for k in range(4)], WAYBILL_SCHEMA)
    at = _cells(spark, [[(str(i % 5), "PDJ", i, f"2024-02-0{i + 1} 10:00:00~T123~DEL")] for i in range(5)])
    clock, run = resolve_clock("2024-03-01 12:00:00"), new_location(spark, "test-small-batches")
    got = stream.stream_status_counts(spark, at, base, run, RULES, clock, files_per_trigger=1)
    merged = mg.apply_cell_changes(base, spark.read.schema(CELL_SCHEMA).parquet(at), RULES)
    assert rows(got.collect()) == rows(st.status_counts(merged, RULES, clock).collect())
    with pytest.raises(ValueError):
        stream.stream_status_counts(spark, at, base, run, RULES, resolve_clock("2024-03-02 12:00:00"))
    wide = stream.stream_cells_to_wide(spark, at, new_location(spark, "test-small-wide"), RULES, files_per_trigger=1)
    assert rows(wide.collect()) == rows(cl.cells_to_wide(spark.read.schema(CELL_SCHEMA).parquet(at), RULES).collect())
