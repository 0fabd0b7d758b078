"""What the keyed table held earlier, read from its versioned cells.

A cell's version is the time of its write in milliseconds since 1970-01-01 UTC.
Where a cell holds several values at one version, the greatest counts, so that
a rerun gives the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from journalstate.functions.entries import entries
from journalstate.functions.values import trim_blanks
from journalstate.operators.cells import MILLIS_PER_DAY, decode_text, is_counted
from journalstate.operators.common import join_lookup, ordered_fill
from journalstate.rules import StatusRules

EPOCH = dt.datetime(1970, 1, 1)


def version_of(moment: dt.datetime) -> int:
    """The version of a write at ``moment`` (UTC)."""
    return (moment.replace(tzinfo=None) - EPOCH) // dt.timedelta(milliseconds=1)


def version_time(version: str) -> Column:
    """A version column as a zoneless UTC time."""
    return F.expr(f"timestampadd(MILLISECOND, {version}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")


def version_day(version: Column) -> Column:
    """The UTC day of a version."""
    return F.date_from_unix_date(F.floor(version / F.lit(MILLIS_PER_DAY)).cast("int"))


def counted_cells(cells: DataFrame, families, rules: StatusRules) -> DataFrame:
    """Live cells of ``families`` with key and value as text."""
    return cells.where(is_counted(families, rules)).select(
        decode_text(F.col("row_key")).alias(rules.key), "family", "version", decode_text(F.col("value")).alias("value")
    )


def restored_values(cells: DataFrame, moment: dt.datetime, rules: StatusRules) -> DataFrame:
    """Per key, what status and status time held before ``moment`` if they were written since.

    Each is a struct with the earlier ``value`` (NULL if the cell did not exist
    yet), or NULL for a family without a write since ``moment``.
    """
    since = version_of(moment)
    families = (rules.status, rules.status_time)

    def earlier(family: str) -> Column:
        mine = F.col("family") == family
        value = F.max(F.when(mine & (F.col("version") < since), F.struct("version", "value")))["value"]
        return F.when(F.max(mine & (F.col("version") >= since)), F.struct(value.alias("value"))).alias(family)

    restored = counted_cells(cells, families, rules).groupBy(rules.key).agg(*[earlier(f) for f in families])
    return restored.where(F.coalesce(*families).isNotNull())


def lost_journal_entries(cells: DataFrame, rules: StatusRules) -> DataFrame:
    """Journal entries that an older version of a journal holds and its newest lacks.

    One row per key and entry text with ``last_version``, the newest version
    that holds it.  Each entry is reduced to that version before it meets the
    journal's newest one, so versions are never paired, and a key with very
    many versions or entries is spread over all tasks.
    """
    journals = counted_cells(cells, [rules.journal], rules)
    written = (
        journals.select(rules.key, "version", F.explode(F.array_distinct(entries(F.col("value"), rules))).alias("entry"))
        .where("entry <> ''")
        .groupBy(rules.key, "entry")
        .agg(F.max("version").alias("last_version"))
    )
    newest = journals.groupBy(rules.key).agg(F.max("version").alias("newest"))
    weights = written.groupBy(rules.key).agg(F.count("*").alias("n"))
    lost = join_lookup(written, newest.join(weights, rules.key), rules.key, "n").where("last_version < newest")
    return lost.select(rules.key, "entry", "last_version")


def status_when_requested(requests: DataFrame, cells: DataFrame, rules: StatusRules, partitions: int) -> DataFrame:
    """Each distinct request with the status and status time that its waybill held at that moment.

    Requests and cells are put in one order per waybill, and each request takes
    the last value before it, so no request is joined with every version.  The
    order is cut into slices, which spreads a waybill with very many cells or
    requests.  ``written_at`` is the time of the status cell.  All three are
    NULL where no cell is old enough.
    """
    families = [rules.status, rules.status_time]
    asked = requests.select(rules.key, "reason", "requested_at").distinct()
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', requested_at)")
    asked = asked.select(
        trim_blanks(F.col(rules.key)).alias("waybill"),
        F.floor(micros / 1000).alias("version"),
        F.struct(rules.key, "reason", "requested_at").alias("request"),
    )
    written = counted_cells(cells, families, rules).withColumnRenamed(rules.key, "waybill")
    written = written.join(asked.select("waybill").distinct(), "waybill", "left_semi").select(
        "waybill",
        "version",
        F.col("value").alias("text"),
        *[F.when(F.col("family") == f, F.struct("version", "value")).alias(f) for f in families],
    )
    both = written.unionByName(asked, allowMissingColumns=True).withColumn("is_request", F.col("request").isNotNull())
    filled = ordered_fill(both, "waybill", ["version", "is_request", "text"], families, partitions)
    return filled.where("is_request").select(
        "request.*",
        *[F.col(f)["value"].alias(f) for f in families],
        version_time(f"{rules.status}.version").alias("written_at"),
    )


def compacted(cells: DataFrame, keep_from: dt.datetime) -> DataFrame:
    """The distinct cells needed to read the table as it was at ``keep_from`` or later.

    Of each cell, whatever its family and qualifier, all versions since
    ``keep_from`` stay and the newest one before it, with every value it has.
    Cells with very many versions stay out of the shuffle that looks up their
    newest one.
    """
    since = version_of(keep_from)
    distinct = cells.select("row_key", "family", "qualifier", "version", "value").distinct()
    older = distinct.where(F.col("version") < since).withColumn("cell", F.struct("row_key", "family", "qualifier"))
    newest = older.groupBy("cell").agg(F.max("version").alias("newest"), F.count("*").alias("n"))
    kept = join_lookup(older, newest, "cell", "n").where("version = newest")
    return distinct.where(F.col("version") >= since).unionByName(kept.drop("cell", "newest"))


def status_stock_by_day(cells: DataFrame, first_day: dt.date, last_day: dt.date, rules: StatusRules) -> DataFrame:
    """Waybills in each stored status at the end of every day from ``first_day`` to ``last_day``.

    Each key's changes from day to day become +1 for the new status and -1 for
    the old one; running sums over the days give the stock, so the result costs
    one pass over the changes however long the period is.
    """
    key, status = rules.key, rules.status
    day = F.greatest(version_day(F.col("version")), F.lit(first_day))
    daily = (
        counted_cells(cells, [status], rules)
        .groupBy(key, day.alias("day"))
        .agg(F.max(F.struct("version", "value"))["value"].alias("status"))
        .where(F.col("day") <= F.lit(last_day))
    )
    before = F.lag("status").over(Window.partitionBy(key).orderBy("day"))
    gained = F.struct("status", F.lit(1).alias("step"))
    lost = F.struct(F.col("before").alias("status"), F.lit(-1).alias("step"))
    steps = daily.withColumn("before", before).select("day", F.inline(F.array(gained, lost)))
    steps = steps.where("status IS NOT NULL").groupBy("status", "day").agg(F.sum("step").alias("step"))
    days = F.sequence(F.lit(first_day), F.lit(last_day))
    calendar = steps.select("status").distinct().select("status", F.explode(days).alias("day"))
    stock = F.sum(F.coalesce("step", F.lit(0))).over(Window.partitionBy("status").orderBy("day"))
    return (
        calendar.join(steps, ["status", "day"], "left")
        .select("day", "status", stock.alias("waybills"))
        .where("waybills > 0")
    )
