"""Operators over the raw cell export of the keyed store.

A cell is (row_key, family, qualifier, version, value) with bytes for the
key and value.  Reductions to "newest cell" are aggregations on a struct
whose first field is the version, so the partial half of each aggregation
collapses a hot row key's many cells on every executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from journalstate.operators.common import ordered_lag
from journalstate.rules import WAYBILL_FAMILIES, StatusRules

MILLIS_PER_DAY = 86_400_000


def decode_text(c: Column) -> Column:
    """UTF-8 bytes to text, each maximal invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def decode_cells(cells: DataFrame) -> DataFrame:
    """Every cell with its key and value decoded to text; repeats kept."""
    return cells.select(
        decode_text(F.col("row_key")).alias("row_key"),
        "family",
        "qualifier",
        "version",
        decode_text(F.col("value")).alias("value"),
    )


def is_live(family: str, rules: StatusRules) -> Column:
    """The cell is the family's live column."""
    return (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(rules.qualifier))


def is_counted(families: tuple[str, ...] | list[str], rules: StatusRules) -> Column:
    """The cell belongs to one of ``families`` under the live qualifier."""
    return F.col("family").isin(*families) & (F.col("qualifier") == F.lit(rules.qualifier))


def cell_versions(cells: DataFrame, families, rules: StatusRules, source: int = 1) -> DataFrame:
    """Cells as sparse wide rows: ``PK`` and one struct(source, version, value) per family.

    Only the cell's own family is filled.  ``source`` ranks change rows above
    base rows when the two are merged.
    """
    decoded_value = decode_text(F.col("value"))
    cols = [
        F.when(
            is_live(f, rules),
            F.struct(F.lit(source).alias("src"), F.col("version").alias("version"), decoded_value.alias("value")),
        ).alias(f)
        for f in families
    ]
    return cells.select(decode_text(F.col("row_key")).alias(rules.key), *cols)


def row_versions(table: DataFrame, families, rules: StatusRules, source: int = 0) -> DataFrame:
    """Wide rows in the same shape as ``cell_versions``, ranked below any cell."""
    cols = [
        F.when(
            F.col(f).isNotNull(),
            F.struct(F.lit(source).alias("src"), F.lit(None).cast("bigint").alias("version"), F.col(f).alias("value")),
        ).alias(f)
        for f in families
    ]
    return table.select(rules.key, *cols)


def newest_per_key(versions: DataFrame, families, rules: StatusRules) -> DataFrame:
    """One row per key with the greatest (source, version, value) of each family."""
    return versions.groupBy(rules.key).agg(*[F.max(f)["value"].alias(f) for f in families])


def cells_to_wide(cells: DataFrame, rules: StatusRules, families=WAYBILL_FAMILIES) -> DataFrame:
    """One row per decoded key with its newest live cell per family.

    Keys whose cells all have other families or qualifiers keep a row of
    NULLs, so the cells are not filtered before the aggregation.
    """
    return newest_per_key(cell_versions(cells, families, rules), families, rules)


def wide_to_cells(table: DataFrame, rules: StatusRules, families=WAYBILL_FAMILIES) -> DataFrame:
    """One cell per key and non-NULL family value, key and value as UTF-8 bytes."""
    long = table.unpivot([rules.key], list(families), "family", "__text").where(F.col("__text").isNotNull())
    return long.select(
        F.encode(rules.key, "UTF-8").alias("row_key"),
        "family",
        F.lit(rules.qualifier).alias("qualifier"),
        F.encode("__text", "UTF-8").alias("value"),
    )


def dedupe_cells(cells: DataFrame) -> DataFrame:
    """Exact repeats removed; rows differing only in value stay."""
    return cells.dropDuplicates(["row_key", "family", "qualifier", "version", "value"])


def latest_cell_versions(cells: DataFrame) -> DataFrame:
    """The newest version of every (row_key, family, qualifier) and its count of versions.

    Versions are first reduced to one row each, so a cell with many repeats
    counts each version once; both steps aggregate partially before their
    shuffle.
    """
    cell = ["row_key", "family", "qualifier"]
    per_version = cells.groupBy(*cell, "version").agg(F.max("value").alias("value"))
    newest = per_version.groupBy(*cell).agg(
        F.max(F.struct("version", "value")).alias("top"), F.count(F.lit(1)).alias("versions")
    )
    return newest.select(*cell, F.col("top.version").alias("version"), F.col("top.value").alias("value"), "versions")


QUARANTINE_REASONS = ("bad_key", "unknown_family", "other_qualifier", "bad_utf8")


def cell_rejection_reason(rules: StatusRules, families=WAYBILL_FAMILIES) -> Column:
    """The first failed check of a raw cell, or NULL for a clean cell."""
    key_ok = F.coalesce(F.hex("row_key").rlike(r"^(3[0-9]){11}\z"), F.lit(False))
    family_ok = F.coalesce(F.col("family").isin(*families), F.lit(False))
    qualifier_ok = F.coalesce(F.col("qualifier") == F.lit(rules.qualifier), F.lit(False))
    utf8_ok = F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(False))
    return (
        F.when(~key_ok, F.lit("bad_key"))
        .when(~family_ok, F.lit("unknown_family"))
        .when(~qualifier_ok, F.lit("other_qualifier"))
        .when(~utf8_ok, F.lit("bad_utf8"))
    )


def classify_cells(cells: DataFrame, rules: StatusRules, families=WAYBILL_FAMILIES) -> DataFrame:
    """All cells with a ``reason`` column; NULL marks a clean cell."""
    return cells.select("*", cell_rejection_reason(rules, families).alias("reason"))


def hot_row_keys(cells: DataFrame, total_rows: int, k: int = 20) -> DataFrame:
    """The ``k`` row keys with the most cells and their share of all rows."""
    return (
        cells.groupBy("row_key")
        .agg(F.count(F.lit(1)).alias("cells"))
        .orderBy(F.col("cells").desc(), F.col("row_key"))
        .limit(k)
        .select("row_key", "cells", (F.col("cells") / F.lit(float(max(total_rows, 1)))).alias("share"))
    )


def conflicting_cell_versions(cells: DataFrame) -> DataFrame:
    """Cells held at one version with two or more distinct values."""
    return (
        cells.groupBy("row_key", "family", "qualifier", "version")
        .agg(F.count_distinct("value").alias("values"))
        .where(F.col("values") >= 2)
    )


def cell_volume_by_day(cells: DataFrame) -> DataFrame:
    """Cells and distinct row keys per UTC day of the version and family as stored."""
    day = F.date_from_unix_date(F.floor(F.col("version") / F.lit(MILLIS_PER_DAY)).cast("int"))
    return cells.groupBy(day.alias("day"), "family").agg(
        F.count(F.lit(1)).alias("cells"), F.count_distinct("row_key").alias("keys")
    )


def approx_distinct_keys_per_family(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct row keys per family (relative error ``rsd``)."""
    return cells.groupBy("family").agg(
        F.approx_count_distinct("row_key", rsd).cast("double").alias("approx_keys")
    )


def status_change_history(cells: DataFrame, rules: StatusRules, partitions: int) -> DataFrame:
    """Each key's stored status changes, from the versioned live status cells.

    Cells are ordered by (version, value) per key and a cell is kept when its
    value differs from the previous one.  The previous cell comes from a lag
    over key ranges rather than over whole keys, so a key holding a large
    share of the cells is spread over many tasks.
    """
    live = cells.where(is_live(rules.status, rules)).select(
        decode_text(F.col("row_key")).alias(rules.key),
        F.col("version").alias("changed_at"),
        decode_text(F.col("value")).alias("status"),
    )
    with_prev = ordered_lag(live, rules.key, ["changed_at", "status"], "status", "previous", partitions, dedupe=True)
    return with_prev.where(~F.col("status").eqNullSafe(F.col("previous"))).select(
        rules.key, "changed_at", "status", "previous"
    )


def snapshot_diff(waybills: DataFrame, latest: DataFrame, rules: StatusRules, families=WAYBILL_FAMILIES) -> DataFrame:
    """Family values where the newest cell differs from the stored row (NULL-safe)."""
    stored = waybills.select(rules.key, *[F.col(f).alias(f"s_{f}") for f in families])
    newest = latest.select(rules.key, *[F.col(f).alias(f"l_{f}") for f in families])
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("family"), F.col(f"s_{f}").alias("stored"), F.col(f"l_{f}").alias("latest"))
            for f in families
        ]
    )
    return (
        stored.join(newest, rules.key, "inner")
        .select(rules.key, F.inline(pairs))
        .where(F.col("latest").isNotNull() & ~F.col("stored").eqNullSafe(F.col("latest")))
    )


# Reference SQL (DuckDB) for the reports that need no text decoding.
WIDE_TO_CELLS_SQL = """
SELECT encode(PK) AS row_key, family, 'CT_COL' AS qualifier, encode(v) AS value
FROM (UNPIVOT (SELECT PK, PDJ, ABM, SLT, DLS, DTS, ALK, SRT, SRJ FROM waybills)
      ON PDJ, ABM, SLT, DLS, DTS, ALK, SRT, SRJ INTO NAME family VALUE v)"""
DEDUPE_CELLS_SQL = "SELECT DISTINCT row_key, family, qualifier, version, value FROM waybill_cells"
LATEST_CELL_VERSIONS_SQL = """
SELECT row_key, family, qualifier, max(version) AS version,
  max(value) FILTER (WHERE version = top) AS value, count(DISTINCT version) AS versions
FROM (SELECT *, max(version) OVER (PARTITION BY row_key, family, qualifier) AS top FROM waybill_cells)
GROUP BY row_key, family, qualifier"""
CONFLICTING_CELL_VERSIONS_SQL = """
SELECT row_key, family, qualifier, version, count(DISTINCT value) AS "values"
FROM waybill_cells GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT value) >= 2"""
HOT_ROW_KEYS_SQL = """
SELECT row_key, count(*) AS cells, count(*) / (SELECT count(*) FROM waybill_cells)::DOUBLE AS share
FROM waybill_cells GROUP BY row_key ORDER BY cells DESC, row_key LIMIT 20"""
CELL_VOLUME_BY_DAY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(version / 86400000) AS INTEGER) AS day,
  family, count(*) AS cells, count(DISTINCT row_key) AS keys
FROM waybill_cells GROUP BY 1, 2"""
