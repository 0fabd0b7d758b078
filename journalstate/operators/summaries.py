"""Small daily summaries of the cell history that answer for any period.

A summary is a HyperLogLog sketch of the row keys that changed on a day.
Sketches of several days, or of several parts of one day, combine into one
without counting a key twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from journalstate.operators.history import version_day

# 2**14 registers: a standard error of 0.8%, in at most 16 KB a day.
SKETCH_SIZE = 14

SUMMARY_SCHEMA = "day date, keys binary"


def add_to_summaries(cells: DataFrame, location: str) -> None:
    """Summarise ``cells`` per UTC day and add the sketches to those at ``location``.

    Later cells are added by another call with only those cells.
    """
    day = version_day(F.col("version")).alias("day")
    sketches = cells.groupBy(day).agg(F.hll_sketch_agg("row_key", SKETCH_SIZE).alias("keys"))
    sketches.write.mode("append").parquet(location)


def distinct_waybills(spark: SparkSession, location: str, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """About how many different waybills changed in each period (first and last day, both included).

    Reads the summaries at ``location`` alone.  Periods may overlap; one
    without changes has 0.
    """
    wanted = spark.createDataFrame(sorted(set(periods)), "first_day date, last_day date")
    days = wanted.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(location)
    found = days.join(summaries, "day", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("keys").alias("keys"))
    estimate = F.coalesce(F.hll_sketch_estimate("keys"), F.lit(0)).cast("double")
    return found.select("first_day", "last_day", estimate.alias("approx_waybills"))
