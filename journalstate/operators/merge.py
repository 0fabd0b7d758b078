"""Keyed upserts expressed as one aggregation.

An upsert of changes into a base table is written as a union of the base
rows and the change rows followed by one ``groupBy(key)`` that keeps, per
family, the greatest struct(source, version, value): any change beats the
base, a newer change beats an older one.  That is one shuffle with partial
aggregation before it, so a key with very many changes is collapsed on each
executor first, and no join is needed.  The same aggregate counts the rows
each side contributes per key, which is how repeated keys are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from journalstate.functions.values import is_populated
from journalstate.operators.cells import cell_versions, is_counted, row_versions
from journalstate.rules import COPY_FAMILIES, WAYBILL_FAMILIES, StatusRules

BASE, CHANGE, BESIDE = 0, 1, 2


def _checked_key(key: str) -> Column:
    """The key, or a failed task when it is NULL or repeated on either side."""
    bad = F.col(key).isNull() | (F.col("__base_rows") > 1) | (F.col("__change_rows") > 1)
    return F.when(~bad, F.col(key)).otherwise(
        F.raise_error(F.concat(F.lit("NULL or repeated key in upsert: "), F.coalesce(F.col(key), F.lit("NULL"))))
    )


def tag_sides(base: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Union of base and change versions, each row tagged with its side."""
    tagged = changes.withColumn("__side", F.lit(CHANGE))
    if base is None:
        return tagged
    return base.withColumn("__side", F.lit(BASE)).unionByName(tagged)


def merge_tagged(
    tagged: DataFrame,
    families,
    rules: StatusRules,
    unique_changes: bool,
    carry: tuple[str, ...] = (),
    keep_versions: bool = False,
    keep_empty: bool = True,
    beside: tuple[str, ...] = (),
) -> DataFrame:
    """Keep the greatest (source, version, value) per key and family.

    With ``unique_changes`` each change key may occur once (a wide update);
    otherwise many change rows per key are expected (raw cells).  The base
    must hold each key at most once either way.  ``carry`` columns are
    functions of the key (such as its key range) kept as leading grouping
    columns, so that an existing ordering on them serves the aggregation.
    With ``keep_versions`` each family keeps the whole winning struct
    instead of its value, so the result can be merged again later.  Without
    ``keep_empty``, keys that only the changes have need a value to get a row.
    ``beside`` columns hold one value per key, on any of its rows, and are kept.
    """
    merged = tagged.groupBy(*carry, rules.key).agg(
        *[(F.max(f) if keep_versions else F.max(f)["value"]).alias(f) for f in families],
        *[F.first(c, ignorenulls=True).alias(c) for c in beside],
        F.count_if(F.col("__side") == BASE).alias("__base_rows"),
        F.count_if(F.col("__side") == CHANGE).alias("__change_rows"),
    )
    if not unique_changes:
        merged = merged.withColumn("__change_rows", F.lit(0))
    if not keep_empty:
        repeated = (F.col("__change_rows") > 1) | F.col(rules.key).isNull()
        merged = merged.where((F.col("__base_rows") > 0) | F.coalesce(*families).isNotNull() | repeated)
    return merged.select(*carry, _checked_key(rules.key).alias(rules.key), *families, *beside)


def merge_versions(
    base: DataFrame | None,
    changes: DataFrame,
    families,
    rules: StatusRules,
    unique_changes: bool,
    keep_versions: bool = False,
) -> DataFrame:
    """Upsert ``changes`` into ``base`` (both in the sparse shape of ``cell_versions``)."""
    return merge_tagged(tag_sides(base, changes), families, rules, unique_changes, keep_versions=keep_versions)


def tagged_sides(source: DataFrame, target: DataFrame | None, rules: StatusRules, families=COPY_FAMILIES) -> DataFrame:
    """The copy's two sides: target rows and the source's rows with their populated cells, tagged.

    Source rows without a populated cell take part by their key, which the merge checks.
    """
    populated = [F.when(is_populated(F.col(f), rules), F.col(f)).alias(f) for f in families]
    changes = row_versions(source.select(rules.key, *populated), families, rules, source=CHANGE)
    base = None if target is None else row_versions(target.select(rules.key, *families), families, rules, source=BASE)
    return tag_sides(base, changes)


def populated_updates(source: DataFrame, rules: StatusRules, families=COPY_FAMILIES) -> DataFrame:
    """Source rows with at least one populated family; other families NULL."""
    cols = [F.when(is_populated(F.col(f), rules), F.col(f)).alias(f) for f in families]
    any_populated = F.lit(False)
    for f in families:
        any_populated = any_populated | is_populated(F.col(f), rules)
    return source.where(any_populated).select(rules.key, *cols)


def populated_family_rows(source: DataFrame, rules: StatusRules, families=COPY_FAMILIES) -> DataFrame:
    """Long form of the populated cells: PK, family, CT_COL."""
    return (
        populated_updates(source, rules, families)
        .unpivot([rules.key], list(families), "family", rules.qualifier)
        .where(F.col(rules.qualifier).isNotNull())
    )


def family_counts(source: DataFrame, rules: StatusRules, families=COPY_FAMILIES) -> DataFrame:
    """Populated cells per family; one row per family, zero included."""
    totals = source.agg(*[F.count_if(is_populated(F.col(f), rules)).alias(f) for f in families])
    return totals.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("family"), F.col(f).alias("cells")) for f in families]))
    )


def copy_populated(
    source: DataFrame, target: DataFrame | None, rules: StatusRules, families=COPY_FAMILIES
) -> DataFrame:
    """The target after upserting the source's populated cells under the same key."""
    return merge_tagged(tagged_sides(source, target, rules, families), families, rules, unique_changes=True, keep_empty=False)


def copy_reconciliation(
    source: DataFrame, target: DataFrame, rules: StatusRules, families=COPY_FAMILIES
) -> DataFrame:
    """Per family and outcome (new_key, changed, same), the populated cells a copy would write."""
    updates = populated_updates(source, rules, families)
    current = target.select(rules.key, F.lit(True).alias("__exists"), F.struct(*families).alias("__old"))
    cells = F.array(*[F.struct(F.lit(f).alias("family"), F.col(f).alias("new"), F.col("__old")[f].alias("old")) for f in families])
    joined = updates.join(current, rules.key, "left").select("__exists", F.inline(cells)).where("new IS NOT NULL")
    outcome = (
        F.when(F.col("__exists").isNull(), F.lit("new_key"))
        .when(F.col("old").eqNullSafe(F.col("new")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.groupBy("family", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("cells"))


def copy_target_orphans(source: DataFrame, target: DataFrame, rules: StatusRules) -> DataFrame:
    """Target rows whose key the source lacks (exact match)."""
    return target.join(source.select(rules.key), rules.key, "left_anti")


def newest_cells(cells: DataFrame, families, rules: StatusRules) -> DataFrame:
    """Per key, the newest counted cell of each family as a change."""
    counted = cell_versions(cells.where(is_counted(families, rules)), families, rules, source=CHANGE)
    return counted.groupBy(rules.key).agg(*[F.max(f).alias(f) for f in families])


def cell_sides(table: DataFrame, cells: DataFrame, rules: StatusRules, families=WAYBILL_FAMILIES) -> DataFrame:
    """The two sides of applying cells to a table: its rows and each key's newest cells, tagged."""
    base = row_versions(table.select(rules.key, *families), families, rules, source=BASE)
    return tag_sides(base, newest_cells(cells, families, rules))


def apply_cell_changes(
    table: DataFrame, cells: DataFrame, rules: StatusRules, families=WAYBILL_FAMILIES
) -> DataFrame:
    """The table with the newest counted cell of each key and family applied.

    New keys are added; a family without a counted cell keeps its value.
    """
    return merge_tagged(cell_sides(table, cells, rules, families), families, rules, unique_changes=True)


def populated_cell_sides(cells: DataFrame, target: DataFrame, rules: StatusRules, families=COPY_FAMILIES) -> DataFrame:
    """The two sides of a copy fed by cells: the target's rows and each key's newest cells where populated.

    A newer unpopulated cell hides an older populated one; keys without any
    populated newest cell take no part.
    """
    newest = newest_cells(cells, families, rules)
    kept = newest.select(rules.key, *[F.when(is_populated(F.col(f)["value"], rules), F.col(f)).alias(f) for f in families])
    base = row_versions(target.select(rules.key, *families), families, rules, source=BASE)
    return tag_sides(base, kept.where(F.coalesce(*families).isNotNull()))


# Reference SQL (DuckDB) for the copy reports.  A cell is populated when it is
# not NULL and its text before the first '~' is not the sentinel.
POPULATED_CELLS_SQL = """
WITH source_cells AS (
  UNPIVOT (SELECT PK, ALK, SRT, SRJ FROM waybills) ON ALK, SRT, SRJ INTO NAME family VALUE CT_COL),
populated AS (SELECT PK, family, CT_COL FROM source_cells WHERE split_part(CT_COL, '~', 1) <> 'NA!@#')
"""
POPULATED_FAMILY_ROWS_SQL = POPULATED_CELLS_SQL + "SELECT PK, family, CT_COL FROM populated"
FAMILY_COUNTS_SQL = POPULATED_CELLS_SQL + """
SELECT f.family, count(p.PK) AS cells
FROM (VALUES ('ALK'), ('SRT'), ('SRJ')) f(family) LEFT JOIN populated p ON p.family = f.family
GROUP BY f.family"""
COPY_RECONCILIATION_SQL = POPULATED_CELLS_SQL + """
, target_cells AS (
  SELECT PK, 'ALK' AS family, ALK AS old FROM waybill_copies UNION ALL SELECT PK, 'SRT', SRT FROM waybill_copies
  UNION ALL SELECT PK, 'SRJ', SRJ FROM waybill_copies)
SELECT p.family,
  CASE WHEN p.PK NOT IN (SELECT PK FROM waybill_copies) THEN 'new_key'
       WHEN t.old IS NOT DISTINCT FROM p.CT_COL THEN 'same' ELSE 'changed' END AS outcome,
  count(*) AS cells
FROM populated p LEFT JOIN target_cells t ON t.PK = p.PK AND t.family = p.family
GROUP BY 1, 2"""
COPY_TARGET_ORPHANS_SQL = """
SELECT PK, ALK, SRT, SRJ FROM waybill_copies WHERE PK NOT IN (SELECT PK FROM waybills)"""
COPY_POPULATED_FAMILIES_SQL = """
WITH updates AS (
  SELECT PK,
    CASE WHEN split_part(ALK, '~', 1) <> 'NA!@#' THEN ALK END AS ALK,
    CASE WHEN split_part(SRT, '~', 1) <> 'NA!@#' THEN SRT END AS SRT,
    CASE WHEN split_part(SRJ, '~', 1) <> 'NA!@#' THEN SRJ END AS SRJ
  FROM waybills),
populated AS (SELECT * FROM updates WHERE ALK IS NOT NULL OR SRT IS NOT NULL OR SRJ IS NOT NULL)
SELECT coalesce(u.PK, t.PK) AS PK, coalesce(u.ALK, t.ALK) AS ALK, coalesce(u.SRT, t.SRT) AS SRT,
  coalesce(u.SRJ, t.SRJ) AS SRJ
FROM populated u FULL OUTER JOIN waybill_copies t ON t.PK = u.PK"""
