"""Closed waybills: which closed long ago, and how long closing took."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from journalstate.functions.clock import Clock
from journalstate.functions.entries import entry_times
from journalstate.functions.journal import text_date
from journalstate.functions.values import first_field
from journalstate.operators.common import keep_computed
from journalstate.operators.status import derive_both, refresh_rows
from journalstate.rules import StatusRules

MINUTE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def closed_long_ago(waybills: DataFrame, rules: StatusRules, clock: Clock, keep_days: int) -> DataFrame:
    """Refreshed rows of waybills that closed more than ``keep_days`` days ago, with ``closed_on``.

    Closed means a new status that is a closure code; a status kept from an
    earlier run isn't one.  A closed waybill whose time text holds no real date
    is left out.
    """
    refreshed = refresh_rows(waybills, rules, clock)
    closed_on = F.when(F.col(rules.status).isin(*rules.closure_codes), text_date(F.substring(rules.status_time, 1, 10)))
    due = F.datediff(clock.date, F.col("closed_on")) > F.lit(keep_days)
    return keep_computed(refreshed.withColumn("closed_on", closed_on), F.coalesce(due, F.lit(False)))


def _closing_time(text: Column) -> Column:
    """Minute text as a zoneless time, NULL if it isn't a real one."""
    return F.when(text.rlike(MINUTE_TEXT), text.try_cast("timestamp_ntz"))


def closing_times_by_service(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """Hours from first scan to closing per service and closing month: mean, median and 90th percentile.

    The service is the first field of the route record (NULL without one).  The
    percentiles are exact: the smallest duration that half, or nine tenths, of
    the group's waybills don't exceed.  Waybills are counted per duration in
    minutes before the shuffle, so a group that holds most of them is no more
    than its different durations.
    """
    service = first_field(F.col("SRT"), rules)
    counted = derive_both(waybills, rules, clock).select(
        F.when(service != F.lit(rules.sentinel), service).alias("service"),
        F.when(F.col("new_DLS").isin(*rules.closure_codes), _closing_time(F.col("new_DTS"))).alias("closed"),
        F.date_trunc("minute", F.array_min(entry_times(F.col(rules.journal), rules))).cast("timestamp_ntz").alias("first"),
    )
    group = ["service", "month"]
    # Waybills without a closing or first time have no minutes and aren't counted.
    # A filter on those times would go below the status rules and run them again.
    durations = (
        counted.select(
            "service",
            F.substring(F.col("closed").cast("string"), 1, 7).alias("month"),
            F.expr("timestampdiff(MINUTE, first, closed)").alias("minutes"),
        )
        .groupBy(*group, "minutes")
        .agg(F.count("minutes").alias("n"))
        .where("n > 0")
    )
    in_group = Window.partitionBy(*group)
    ranked = durations.select(
        *group,
        "minutes",
        "n",
        F.sum("n").over(in_group.orderBy("minutes")).alias("up_to"),
        F.sum("n").over(in_group).alias("total"),
    )

    def percentile(tenths: int) -> Column:
        return F.min(F.when(F.col("up_to") * 10 >= F.col("total") * tenths, F.col("minutes"))) / F.lit(60.0)

    return ranked.groupBy(*group).agg(
        F.sum("n").alias("waybills"),
        (F.sum(F.col("minutes") * F.col("n")) / F.sum("n") / F.lit(60.0)).alias("mean_hours"),
        percentile(5).alias("median_hours"),
        percentile(9).alias("p90_hours"),
    )
