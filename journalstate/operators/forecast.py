"""When open waybills will close, judged by how all shipments moved on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from journalstate.functions.clock import Clock
from journalstate.functions.entries import entries, entry_code, entry_time
from journalstate.operators.common import keep_computed
from journalstate.operators.status import derive_both
from journalstate.rules import StatusRules


def _scans(journal: Column, codes: list[str], rules: StatusRules) -> Column:
    """A journal's distinct entries with a time and a known code, as (time, position, code) in time order."""
    read = F.transform(
        F.array_distinct(entries(journal, rules)),
        lambda e, i: F.struct(entry_time(e).alias("time"), i.alias("position"), entry_code(e, rules).alias("code")),
    )
    return F.array_sort(F.filter(read, lambda s: s["time"].isNotNull() & s["code"].isin(*codes)))


def moves(waybills: DataFrame, codes: list[str], rules: StatusRules) -> DataFrame:
    """(code, next_code, n, seconds): how often one scan followed another, and the time between them in all.

    At most one row per pair of ``codes``, summed before the shuffle.
    """
    scans = waybills.select(_scans(F.col(rules.journal), codes, rules).alias("s")).where("size(s) > 1")
    pairs = F.arrays_zip(F.expr("slice(s, 1, size(s) - 1)").alias("a"), F.expr("slice(s, 2, size(s) - 1)").alias("b"))
    return (
        scans.select(F.inline(pairs))
        .groupBy(F.col("a.code").alias("code"), F.col("b.code").alias("next_code"))
        .agg(F.count("*").alias("n"), F.sum(F.expr("timestampdiff(SECOND, a.time, b.time)")).alias("seconds"))
    )


def hours_to_close(followed: list[tuple[str, str, int, int]], closure_codes: list[str]) -> dict[str, float]:
    """Expected hours until a closure scan per code, from rows of ``moves``.

    0 for closure codes.  For any other code it is the mean, over all moves
    from it, of the hours the move took and those expected after it: one linear
    equation per code.  Codes from which no chain of moves leads to a closure
    are left out, and so are moves to them.
    """
    leads = set(closure_codes)
    while more := {a for a, b, _, _ in followed if b in leads} - leads:
        leads |= more
    open_codes = sorted(leads - set(closure_codes))
    place = {code: i for i, code in enumerate(open_codes)}
    weights, hours = np.zeros((len(place), len(place))), np.zeros(len(place))
    for a, b, n, seconds in followed:
        if a in place and b in leads:
            weights[place[a], place[a]] += n
            hours[place[a]] += seconds / 3600
            if b in place:
                weights[place[a], place[b]] -= n
    return dict.fromkeys(closure_codes, 0.0) | dict(zip(open_codes, np.linalg.solve(weights, hours).tolist()))


def expected_closing_times(waybills: DataFrame, codes: list[str], rules: StatusRules, clock: Clock) -> DataFrame:
    """Open waybills that have a scan: the last scan's code and time, the hours until closing and when that is.

    ``codes`` are all known status codes, a configuration-sized list, so the
    counts of moves between them fit the driver at any table size.  Where no
    shipment with such a last scan ever closed, hours and time are NULL.
    """
    expected = hours_to_close([tuple(r) for r in moves(waybills, codes, rules).collect()], rules.closure_codes)
    hours = waybills.sparkSession.createDataFrame(list(expected.items()), "last_code string, hours_to_close double")
    derived = derive_both(waybills, rules, clock)
    still_open = keep_computed(derived.select(rules.key, rules.journal, "new_DLS"), F.col("new_DLS") == rules.open_status)
    last = still_open.select(rules.key, F.try_element_at(_scans(F.col(rules.journal), codes, rules), F.lit(-1)).alias("last"))
    return (
        last.where("last IS NOT NULL")
        .select(rules.key, F.col("last.code").alias("last_code"), F.col("last.time").alias("last_scan"))
        .join(F.broadcast(hours), "last_code", "left")
        .select(
            rules.key,
            "last_code",
            "last_scan",
            "hours_to_close",
            F.expr("last_scan + make_dt_interval(0, 0, 0, round(hours_to_close * 3600, 3))").alias("expected_close"),
        )
    )
