"""The copy job: upsert populated ALK, SRT and SRJ cells into the copy table.

``copy_table`` is one plan: both tables are read with all-string schemas,
the source cells and the target rows are range-partitioned on the key
together, and one aggregation per key merges and checks them (the source wins a
populated family, the target keeps the rest).  The aggregation reuses the
range partitioning, so the merge and the key-range layout share one shuffle.

``copy_table_resumable`` writes and records the cells of one family after
another, so a stop after some families leaves them in place and a restart
finishes only the remaining ones; a single merge then makes the new table.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from journalstate.operators.cells import row_versions
from journalstate.operators.merge import BASE, CHANGE, populated_updates, tag_sides, tagged_sides
from journalstate.plans.layout import merge_by_range, read_keyed_table, write_keyed_table
from journalstate.rules import COPY_FAMILIES, StatusRules
from journalstate.sources.storage import (
    assert_new_location,
    attempt_location,
    read_or_record_manifest,
    read_progress,
    record_progress,
)
from journalstate.sources.tables import read_table, string_schema


def read_target(spark: SparkSession, location: str | None, families=COPY_FAMILIES) -> DataFrame | None:
    """The copy target, or None when the table does not exist yet."""
    if location is None:
        return None
    try:
        return read_table(spark, location, string_schema(("PK", *families)))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def check_source_keys(source: DataFrame, key: str) -> None:
    """Refuse a source with a NULL or repeated key, also where its cells hold nothing to copy."""
    bad = source.groupBy(key).agg(F.count("*").alias("n")).where(F.col(key).isNull() | (F.col("n") > 1)).first()
    if bad is not None:
        raise ValueError(f"NULL or repeated key in the copy's source: {bad[0]!r}")


def copy_table(
    spark: SparkSession,
    source: str,
    target: str | None,
    output: str,
    rules: StatusRules,
    families=COPY_FAMILIES,
    ranges: int = 5,
) -> DataFrame:
    """Copy populated families from ``source`` into ``target``; write the result to ``output``.

    An absent target is created: the result is then the populated source rows.
    """
    assert_new_location(output, [source] + ([target] if target else []))
    src = read_table(spark, source, string_schema(("PK", *families)))
    sides = tagged_sides(src, read_target(spark, target, families), rules, families)
    merged = merge_by_range(sides, rules, families, ranges, keep_empty=False)
    write_keyed_table(merged, output, rules.key, ranges, check_keys=False, already_ranged=True)
    return read_keyed_table(spark, output, ["PK", *families])


def copy_table_resumable(
    spark: SparkSession,
    source: str,
    target: str | None,
    run: str,
    rules: StatusRules,
    families=COPY_FAMILIES,
    ranges: int = 5,
    max_units: int | None = None,
) -> DataFrame | None:
    """Copy family by family under the run folder ``run``.

    Each family's cells are written and recorded on their own, and a restart
    goes on with the families that are missing.  When all are there, one merge
    brings them into the target, which is published only then.  ``max_units``
    limits how many families this call writes; the table is returned once it is
    published, otherwise None.
    """
    assert_new_location(run, [source] + ([target] if target else []))
    done = read_progress(spark, run)
    manifest = read_or_record_manifest(
        spark, run, {"source": source, "target": target, "families": list(families)}, done
    )
    columns = ["PK", *families]
    if "published" in done:
        return read_keyed_table(spark, json.loads(done["published"])["path"], columns)
    paths = {f: json.loads(done[f"family-{f}"])["path"] for f in manifest["families"] if f"family-{f}" in done}
    missing = [f for f in manifest["families"] if f not in paths]
    src = read_table(spark, source, string_schema(("PK", *families)))
    if missing:
        check_source_keys(src, "PK")
    for f in missing[:max_units]:
        paths[f] = attempt_location(run, f"family-{f}")
        populated_updates(src.select("PK", f), rules, [f]).write.mode("errorifexists").parquet(paths[f])
        record_progress(spark, run, f"family-{f}", {"path": paths[f]})
    if len(paths) < len(manifest["families"]):
        return None
    cells = [row_versions(read_table(spark, paths[f], string_schema(("PK", f))), [f], rules, source=CHANGE) for f in families]
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cells)
    current = read_target(spark, target, families)
    base = None if current is None else row_versions(current, families, rules, source=BASE)
    merged = merge_by_range(tag_sides(base, changes), rules, families, ranges, unique_changes=False)
    path = attempt_location(run, "table")
    write_keyed_table(merged, path, rules.key, ranges, check_keys=False, already_ranged=True)
    record_progress(spark, run, "published", {"path": path})
    return read_keyed_table(spark, path, columns)
