"""Double-booked shipments and expected closing times, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import combinations

import pytest

from journalstate import jobs
from journalstate.operators import double_booking
from journalstate.operators.double_booking import double_booked_waybills
from journalstate.operators.forecast import hours_to_close
from journalstate.rules import StatusRules
from journalstate.sources.tables import WAYBILL_SCHEMA
from tests.compare import rows
from tests.plain_rules import closure_codes, derive, entries, read, real_time

AS_OF = dt.datetime(2024, 3, 1, 12)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def booked_twice(journals: dict[str, str | None], least: float) -> list[tuple]:
    scans = {k: set(entries(j)) - {""} for k, j in journals.items()}
    holders = defaultdict(set)
    for key, held in scans.items():
        for scan in held:
            holders[scan].add(key)
    pairs = {p for keys in holders.values() for p in combinations(sorted(keys), 2)}
    found = ((a, b, len(scans[a] & scans[b]), len(scans[a] & scans[b]) / len(scans[a] | scans[b])) for a, b in pairs)
    return [p for p in found if p[3] >= least]


def test_double_booked_waybills(spark, tables):
    expected = booked_twice({w["PK"]: w["PDJ"] for w in read(tables, "waybills")}, 0.8)
    assert rows(jobs.double_booked_waybills(spark, tables).collect()) == rows(expected)


@pytest.mark.parametrize("least", [0.3, 0.5, 0.75, 0.8, 1.0])
def test_pairs_of_journals_full_of_common_scans(spark, least):
    """Made-up journals: few different scans, some in nearly all, so that many pairs lie on the limit."""
    rng = random.Random(5)
    journals = {"none": None, "na": "NA!@#", "empty": "", "bars": "||"}
    for i in range(250):
        common = [f"c{x}" for x in range(12) if rng.random() < 0.9]
        rare = [f"r{rng.randrange(60)}" for _ in range(rng.randrange(4))]
        held = rng.choice([common[:4], common, common[: rng.randrange(1, 9)]]) + rare
        rng.shuffle(held)
        journals[f"k{i:03}"] = "|".join(held + held[:1])
    table = spark.createDataFrame([(k, j, *[None] * 7) for k, j in journals.items()], WAYBILL_SCHEMA)
    expected = booked_twice(journals, least)
    assert len(expected) > 10
    assert rows(double_booked_waybills(table, StatusRules(), least).collect()) == rows(expected)


def test_only_scans_that_journals_share_are_counted_and_ordered(spark, monkeypatch):
    """Made-up journals: each has scans of its own, some have others in common, one has none at all."""
    journals = {f"k{i}": f"own{i}|also{i}|x|y|z|v|w|u|t|s" for i in range(3)}
    journals |= {"alone": "only|here", "none": None, "same": journals["k0"], "again": "own0|also0|x|y|z|v|w|u|t"}
    written, stage = {}, double_booking.staged

    def counted(df, name):
        written[name] = stage(df, name)
        return written[name]

    monkeypatch.setattr(double_booking, "staged", counted)
    table = spark.createDataFrame([(k, j, *[None] * 7) for k, j in journals.items()], WAYBILL_SCHEMA)
    got = double_booked_waybills(table, StatusRules(), 0.6)
    assert rows(got.collect()) == rows(booked_twice(journals, 0.6))
    assert written["scan-counts"].count() == 10  # eight in all long journals, two in those of k0
    assert written["ordered-scans"].count() == 4
    assert written["scans-to-compare"].count() == 4


def scans(journal: str | None, codes: set[str]) -> list[tuple]:
    read_ = [(real_time(e, 19), i, (e.split("~") + [None])[1]) for i, e in enumerate(dict.fromkeys(entries(journal)))]
    return sorted(s for s in read_ if s[0] and s[2] in codes)


def test_expected_closing_times(spark, tables):
    """The plain version repeats the mean over all moves until nothing changes."""
    closing, waybills = closure_codes(tables), read(tables, "waybills")
    codes = {c["code"] for c in read(tables, "status_codes")}
    after = defaultdict(list)
    for w in waybills:
        held = scans(w["PDJ"], codes)
        for a, b in zip(held, held[1:]):
            after[a[2]].append((b[2], (b[0] - a[0]).total_seconds() / 3600))
    leads = set(closing)
    for _ in codes:
        leads |= {c for c in after if any(b in leads for b, _ in after[c])}
    hours = dict.fromkeys(leads, 0.0)
    for _ in range(3000):
        for c in leads - set(closing):
            known = [gap + hours[b] for b, gap in after[c] if b in leads]
            hours[c] = sum(known) / len(known)
    expected = {}
    for w in waybills:
        held = scans(w["PDJ"], codes)
        if held and derive(w, closing, AS_OF)[0] == "UD":
            expected[w["PK"]] = (held[-1][2], held[-1][0], hours.get(held[-1][2]))
    got = jobs.expected_closing_times(spark, tables).collect()
    assert len(got) == len(expected) > 0
    for key, code, last, wait, close in got:
        assert (code, last) == expected[key][:2]
        assert wait == pytest.approx(expected[key][2], abs=1e-4)
        assert (close is None) == (wait is None)
        assert close is None or abs(close - last - dt.timedelta(hours=wait)) < dt.timedelta(seconds=1)


def test_codes_that_never_lead_to_a_closure_have_no_expected_hours():
    moved = [("a", "b", 1, 3600), ("a", "end", 1, 7200), ("b", "a", 2, 7200), ("a", "lost", 5, 9), ("lost", "lost", 1, 1)]
    assert hours_to_close(moved, ["end"]) == pytest.approx({"end": 0.0, "a": 4.0, "b": 5.0})
    assert hours_to_close([], ["end"]) == {"end": 0.0}
