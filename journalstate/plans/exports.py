"""Cell-level exports and quarantine splits.

Each job computes its classification once and writes it in one pass; where
a job has two outputs (clean and quarantined rows) they are written as two
lanes of one partitioned write, so the input is scanned once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from journalstate.functions.clock import Clock
from journalstate.functions.values import is_eleven_digit_key
from journalstate.operators.cells import classify_cells
from journalstate.operators.journal import journal_issues
from journalstate.operators.profiles import malformed_keys
from journalstate.operators.status import changed_status_rows, invalid_stored_status, status_cells
from journalstate.rules import StatusRules

LANE = "lane"
CLEAN, QUARANTINE = "clean", "quarantine"


def _read_lane(spark: SparkSession, location: str, lane: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(f"{location}/{LANE}={lane}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_status_cells(
    spark: SparkSession, waybills: DataFrame, location: str, rules: StatusRules, clock: Clock
) -> DataFrame:
    """Write new status and time as cells; appends to the cell table, creating it if absent."""
    cells = status_cells(waybills, rules, clock)
    cells.write.mode("append").parquet(location)
    return spark.read.schema(cells.schema).parquet(location)


def write_changed_status(
    spark: SparkSession, waybills: DataFrame, location: str, rules: StatusRules, clock: Clock
) -> DataFrame:
    """Write only the changed values as family updates (PK, CT_COL) per family.

    The changed rows (old and new values) are derived once and written under
    ``rows``; the family updates under ``updates/family=...`` are read from
    that small table.  Returns the changed rows.
    """
    changed = changed_status_rows(waybills, rules, clock)
    changed.write.mode("errorifexists").parquet(f"{location}/rows")
    written = spark.read.schema(changed.schema).parquet(f"{location}/rows")
    updates = F.array(
        F.when(
            ~F.col("old_DLS").eqNullSafe(F.col("new_DLS")),
            F.struct(F.lit(rules.status).alias("family"), F.col("new_DLS").alias(rules.qualifier)),
        ),
        F.when(
            ~F.col("old_DTS").eqNullSafe(F.col("new_DTS")),
            F.struct(F.lit(rules.status_time).alias("family"), F.col("new_DTS").alias(rules.qualifier)),
        ),
    )
    long = written.select(rules.key, F.inline(F.filter(updates, lambda u: u.isNotNull())))
    long.write.mode("errorifexists").partitionBy("family").parquet(f"{location}/updates")
    return written


def split_waybill_keys(spark: SparkSession, waybills: DataFrame, location: str, rules: StatusRules):
    """Write well-formed rows unchanged to the clean lane and malformed ones (with
    trimmed key and clash flag) to the quarantine lane.  Returns (clean, quarantined)."""
    lanes = {CLEAN: waybills.where(is_eleven_digit_key(F.col(rules.key))), QUARANTINE: malformed_keys(waybills, rules)}
    for lane, rows in lanes.items():
        rows.write.mode("errorifexists").parquet(f"{location}/{LANE}={lane}")
    return tuple(_read_lane(spark, location, lane, rows.schema) for lane, rows in lanes.items())


def split_cells(spark: SparkSession, cells: DataFrame, location: str, rules: StatusRules):
    """Write clean cells and rejected cells (with their reason) as two lanes."""
    classified = classify_cells(cells, rules).withColumn(
        LANE, F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    )
    classified.write.mode("errorifexists").partitionBy(LANE).parquet(location)
    schema = classified.drop(LANE).schema
    clean = _read_lane(spark, location, CLEAN, schema).drop("reason")
    rejected = _read_lane(spark, location, QUARANTINE, schema)
    return clean, rejected


def quarantine_journals(spark: SparkSession, waybills: DataFrame, location: str, rules: StatusRules) -> DataFrame:
    """Write each defective journal's waybill with its list of issues; return them."""
    issues = journal_issues(waybills, rules)
    issues.write.mode("errorifexists").parquet(location)
    return spark.read.schema(issues.schema).parquet(location)


def quarantine_stored_status(spark: SparkSession, waybills: DataFrame, location: str, rules: StatusRules) -> DataFrame:
    """Write waybills whose stored status is outside the vocabulary; return them."""
    bad = invalid_stored_status(waybills, rules)
    bad.write.mode("errorifexists").parquet(location)
    return spark.read.schema(bad.schema).parquet(location)
