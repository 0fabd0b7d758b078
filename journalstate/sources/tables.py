"""Explicit schemas and readers for the waybill tables.

Every table is read with a fixed schema, never an inferred one: the keyed
store's cells are all text, so a wide row is a key plus one nullable string
per family, and the raw cell export keeps bytes as bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from journalstate.rules import COPY_FAMILIES, WAYBILL_FAMILIES


def string_schema(columns: list[str] | tuple[str, ...]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


WAYBILL_SCHEMA = string_schema(("PK", *WAYBILL_FAMILIES))
COPY_SCHEMA = string_schema(("PK", *COPY_FAMILIES))
CELL_SCHEMA = StructType(
    [
        StructField("row_key", BinaryType(), True),
        StructField("family", StringType(), True),
        StructField("qualifier", StringType(), True),
        StructField("version", LongType(), True),
        StructField("value", BinaryType(), True),
    ]
)
AUDIT_KEY_SCHEMA = StructType(
    [
        StructField("PK", StringType(), True),
        StructField("reason", StringType(), True),
        StructField("requested_at", TimestampNTZType(), True),
    ]
)
STATUS_CODE_SCHEMA = StructType(
    [
        StructField("code", StringType(), True),
        StructField("kind", StringType(), True),
        StructField("priority", IntegerType(), True),
        StructField("label", StringType(), True),
    ]
)

SCHEMAS = {
    "waybills": WAYBILL_SCHEMA,
    "waybill_copies": COPY_SCHEMA,
    "waybill_cells": CELL_SCHEMA,
    "audit_keys": AUDIT_KEY_SCHEMA,
    "status_codes": STATUS_CODE_SCHEMA,
}


def table_location(tables_dir: str, name: str) -> str:
    """Where a named table lives inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``location`` with an explicit schema."""
    return spark.read.schema(schema).parquet(location)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the known tables from a folder, with its fixed schema."""
    return read_table(spark, table_location(tables_dir, name), SCHEMAS[name])
