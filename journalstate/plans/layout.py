"""Writing keyed tables: key ranges, sorted files, checked keys.

A keyed table is written as ``ranges`` key ranges (directories
``key_range=1`` ..), each sorted by key.  Every range is split into several
range partitions so that a large table is written by many tasks; the number
per range follows the session's ``spark.sql.shuffle.partitions``, which a
cluster sizes for its data.  Keys are checked in the same plan: a NULL or
repeated key fails the write instead of multiplying rows downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from journalstate.operators.merge import merge_tagged
from journalstate.rules import StatusRules

RANGE_COLUMN = "key_range"


def partitions_per_range(df: DataFrame, ranges: int) -> int:
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, shuffle // ranges)


def with_key_ranges(df: DataFrame, key: str, ranges: int = 5, per_range: int | None = None) -> DataFrame:
    """Range-partition on ``key`` and number the ranges 1..``ranges``.

    The range index is taken from the partition a row landed in, so it is
    stable across task retries of the same plan.
    """
    per_range = per_range or partitions_per_range(df, ranges)
    return df.repartitionByRange(ranges * per_range, key).withColumn(
        RANGE_COLUMN, (F.floor(F.spark_partition_id() / F.lit(per_range)) + F.lit(1)).cast("int")
    )


def reject_bad_keys(df: DataFrame, key: str, within: list[str] | None = None) -> DataFrame:
    """Fail the job on a NULL or repeated key.

    The window is partitioned by the key (and the range column when given),
    which the preceding range partitioning already satisfies, so the check
    adds no shuffle.
    """
    part = [*(within or []), key]
    n = F.count(F.lit(1)).over(Window.partitionBy(*part))
    ok = F.col(key).isNotNull() & (n == F.lit(1))
    return df.withColumn(
        key,
        F.when(ok, F.col(key)).otherwise(
            F.raise_error(F.concat(F.lit("NULL or repeated key: "), F.coalesce(F.col(key), F.lit("NULL"))))
        ),
    )


def lay_out_with(table: DataFrame, changes: DataFrame, key: str, ranges: int = 5) -> DataFrame:
    """The rows of ``table`` by key range, each beside its row of ``changes``.

    ``changes`` has at most one row per key; its other columns arrive in the
    struct ``change``, NULL for a key without changes.  Keys that only
    ``changes`` has are left out.  Both sides go through one range shuffle,
    which serves the match, the key check and the layout of the written table.
    """
    others = [c for c in table.columns if c != key]
    row = F.struct(*others)
    change = F.struct(*[c for c in changes.columns if c != key])
    rows = table.select(key, row.alias("row"))
    edits = changes.select(key, change.alias("change"))
    both = rows.unionByName(edits, allowMissingColumns=True)
    merged = (
        with_key_ranges(both, key, ranges)
        .groupBy(RANGE_COLUMN, key)
        .agg(F.first("row", True).alias("row"), F.first("change", True).alias("change"), F.count("row").alias("rows"))
        .where("rows > 0")
    )
    bad = F.col(key).isNull() | (F.col("rows") > 1)
    message = F.concat(F.lit("NULL or repeated key: "), F.coalesce(F.col(key), F.lit("NULL")))
    checked = F.when(~bad, F.col(key)).otherwise(F.raise_error(message))
    return merged.select(checked.alias(key), "row.*", "change", RANGE_COLUMN)


def merge_by_range(sides: DataFrame, rules: StatusRules, families, ranges: int = 5, unique_changes: bool = True, keep_empty: bool = True) -> DataFrame:
    """Merge the tagged ``sides`` of an upsert, range-partitioned on the key, with the range's number.

    The key range is numbered before the merge and grouped on with the key,
    so the range shuffle serves the aggregation and one sort serves both the
    aggregation and the writer.
    """
    laid = with_key_ranges(sides, rules.key, ranges)
    return merge_tagged(laid, families, rules, unique_changes, carry=(RANGE_COLUMN,), keep_empty=keep_empty)


def write_keyed_table(
    df: DataFrame,
    location: str,
    key: str = "PK",
    ranges: int = 5,
    per_range: int | None = None,
    check_keys: bool = True,
    already_ranged: bool = False,
) -> None:
    """Write ``df`` as key ranges of key-sorted Parquet files at a new location."""
    laid = df if already_ranged else with_key_ranges(df, key, ranges, per_range)
    laid = laid.sortWithinPartitions(RANGE_COLUMN, key)
    if check_keys:
        laid = reject_bad_keys(laid, key, within=[RANGE_COLUMN])
    laid.write.mode("errorifexists").partitionBy(RANGE_COLUMN).parquet(location)


def read_keyed_table(spark, location: str, columns: list[str]) -> DataFrame:
    """A written keyed table without its range column."""
    return spark.read.parquet(location).select(*columns)
