"""Row-multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("waybills", "waybill_copies", "waybill_cells", "audit_keys", "status_codes")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def rows(values) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in values)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = rows(spark_rows), rows(sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return f"spark-only {only_spark}\nsql-only {only_sql}"
