"""Reports over the cell history and the status rules, against plain Python over the same files."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import product
from math import ceil

import pytest

from journalstate import jobs
from journalstate.functions.clock import resolve_clock
from journalstate.operators.closing import closing_times_by_service
from journalstate.operators.common import ordered_fill
from journalstate.operators.history import compacted, lost_journal_entries
from journalstate.operators.summaries import add_to_summaries, distinct_waybills
from journalstate.plans.maintenance import rollback_refresh
from journalstate.rules import StatusRules
from journalstate.sources.tables import CELL_SCHEMA, WAYBILL_SCHEMA, load, table_location
from journalstate.streaming.sessions import reported_sessions, stream_activity_sessions
from tests.compare import rows
from tests.plain_rules import EPOCH, NA, closure_codes, derive, entries, live_cells, read, real_time, text

AS_OF = dt.datetime(2024, 3, 1, 12)
MS = dt.timedelta(milliseconds=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def lost(cells) -> list[tuple]:
    newest, last = {}, {}
    for key, _, version, value in cells:
        newest[key] = max(newest.get(key, version), version)
        for e in filter(None, entries(value)):
            last[key, e] = max(last.get((key, e), version), version)
    return [(k, e, v) for (k, e), v in last.items() if v < newest[k]]


def test_lost_entries(spark, tables):
    got = jobs.lost_journal_entries(spark, tables)
    assert rows(got.collect()) == rows(lost(live_cells(tables, "PDJ")))


def test_lost_entries_of_a_key_with_very_many_versions(spark):
    rng = random.Random(1)
    cells = [("hot", "PDJ", v, "|".join(rng.choices("abcdefghij", k=4) + [str(v // 3)])) for v in range(6000)]
    cells += [(f"k{i % 1500}", "PDJ", i, rng.choice([NA, "", "a|b", "b"])) for i in range(4000)]
    table = spark.createDataFrame([(k.encode(), f, "CT_COL", v, t.encode()) for k, f, v, t in cells], CELL_SCHEMA)
    assert rows(lost_journal_entries(table, StatusRules()).collect()) == rows(lost(cells))


def test_status_when_requested(spark, tables):
    cells = defaultdict(list)
    for key, family, version, value in live_cells(tables, "DLS", "DTS"):
        cells[key, family].append((version, value))
    expected = set()
    for r in read(tables, "audit_keys"):
        asked = r["requested_at"]
        held = []
        for family in ("DLS", "DTS"):
            before = [c for c in cells[r["PK"].strip(" \t"), family] if EPOCH + c[0] * MS <= asked]
            held.append(max(before, default=None))
        dls, dts = held
        expected.add((r["PK"], r["reason"], asked, dls and dls[1], dts and dts[1], dls and EPOCH + dls[0] * MS))
    assert rows(jobs.status_when_requested(spark, tables).collect()) == rows(expected)


def test_fill_goes_on_over_slices(spark):
    rng = random.Random(4)
    table = [(rng.choice(["a", "hot", "hot", "hot", "z"]), i, rng.choice([None] * 9 + [i]), rng.choice([None] * 500 + [i])) for i in range(5000)]
    held, expected = {}, []
    for k, i, v, w in sorted(table):
        old = held.get(k, (None, None))
        held[k] = (old[0] if v is None else v, old[1] if w is None else w)
        expected.append((k, i, *held[k]))
    got = ordered_fill(spark.createDataFrame(table, "k string, i int, v int, w int"), "k", ["i"], ["v", "w"], 16)
    assert rows(got.collect()) == rows(expected)


def test_status_stock_by_day(spark, tables):
    first, last = dt.date(2023, 10, 1), dt.date(2024, 3, 1)
    cells = sorted((v, value, k) for k, _, v, value in live_cells(tables, "DLS"))
    expected, held, at = [], {}, 0
    for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
        while at < len(cells) and (EPOCH + cells[at][0] * MS).date() <= day:
            held[cells[at][2]] = cells[at][1]
            at += 1
        counts = defaultdict(int)
        for status in held.values():
            counts[status] += 1
        expected += [(day, status, n) for status, n in counts.items()]
    assert rows(jobs.status_stock_by_day(spark, tables).collect()) == rows(expected)


def test_compacted_history_restores_the_same_tables(spark, tables, tmp_path):
    keep_from = dt.datetime(2024, 1, 1)
    cells = {(bytes(c["row_key"]), c["family"], c["qualifier"], c["version"], bytes(c["value"])) for c in read(tables, "waybill_cells")}
    older = defaultdict(int)
    for c in cells:
        if EPOCH + c[3] * MS < keep_from:
            older[c[:3]] = max(older[c[:3]], c[3])
    expected = [c for c in cells if EPOCH + c[3] * MS >= keep_from or c[3] == older[c[:3]]]
    got = jobs.compact_cell_history(spark, tables)
    assert rows(got.collect()) == rows(expected)
    assert rows(compacted(got, keep_from).collect()) == rows(expected)
    restored = [
        rollback_refresh(spark, table_location(tables, "waybills"), history, f"{tmp_path}/{i}", keep_from, StatusRules())
        for i, history in enumerate((got, load(spark, tables, "waybill_cells")))
    ]
    assert rows(restored[0].collect()) == rows(restored[1].collect())


def test_distinct_waybills_of_any_period(spark, tables, tmp_path):
    days = defaultdict(set)
    for c in read(tables, "waybill_cells"):
        days[(EPOCH + c["version"] * MS).date()].add(bytes(c["row_key"]))
    for r in jobs.distinct_waybills_any_period(spark, tables).collect():
        period = [r["first_day"] + dt.timedelta(days=i) for i in range((r["last_day"] - r["first_day"]).days + 1)]
        true = len(set().union(*(days.get(d, ()) for d in period)))
        assert abs(r["approx_waybills"] - true) <= 0.05 * true, r


def test_summaries_take_later_cells(spark, tmp_path):
    day = 86_400_000
    cells = spark.range(60_000).selectExpr("cast(cast(id % 40000 as string) as binary) row_key", f"id % 10 * {day}L version")
    add_to_summaries(cells.where("version % 2 = 0 AND row_key < '2'"), f"{tmp_path}/days")
    add_to_summaries(cells.where("row_key >= '2'"), f"{tmp_path}/days")
    add_to_summaries(cells, f"{tmp_path}/days")
    ask = [(dt.date(1970, 1, 1), dt.date(1970, 1, n)) for n in (1, 3, 10)] + [(dt.date(1980, 1, 1), dt.date(1980, 1, 2))] * 2
    got = {r["last_day"]: r["approx_waybills"] for r in distinct_waybills(spark, f"{tmp_path}/days", ask).collect()}
    assert got.pop(dt.date(1980, 1, 2)) == 0
    assert [got[dt.date(1970, 1, n)] for n in (1, 3, 10)] == pytest.approx([4000, 12000, 40000], rel=0.05)


def sessions(cells, gap: dt.timedelta) -> list[tuple]:
    times = defaultdict(list)
    for c in {tuple(bytes(v) if isinstance(v, bytes) else v for v in c.values()) for c in cells}:
        times[text(c[0])].append(c[3])
    out = []
    for key, versions in times.items():
        run = []
        for v in sorted(versions):
            if run and v - run[-1] >= gap // MS:
                out.append((key, EPOCH + run[0] * MS, EPOCH + run[-1] * MS, len(run)))
                run = []
            run.append(v)
        out.append((key, EPOCH + run[0] * MS, EPOCH + run[-1] * MS, len(run)))
    return out


def test_activity_sessions(spark, tables):
    expected = sessions(read(tables, "waybill_cells"), dt.timedelta(hours=24))
    assert rows(jobs.waybill_activity_sessions(spark, tables).collect()) == rows(expected)


def test_late_cells_correct_reported_sessions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("journalstate.streaming.sessions.FOLD_EVERY", 2)
    rng = random.Random(9)
    hour, gap, cells = 3_600_000, dt.timedelta(hours=5), []
    for batch in range(5):
        # Made up for the test: cells in any order, some of them exact repeats of earlier ones.
        new = [(rng.choice([b"a", b"b", b"c"]), "DLS", "CT_COL", rng.randrange(400) * hour, b"v") for _ in range(25)]
        new += rng.sample(cells, min(4, len(cells)))
        cells += new
        spark.createDataFrame(new, CELL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/cells")
        got = stream_activity_sessions(spark, f"{tmp_path}/cells", f"{tmp_path}/run", gap)
        expected = sessions([dict(zip(CELL_SCHEMA.names, c)) for c in cells], gap)
        assert rows(got.collect()) == rows(expected)
        past = EPOCH + max(c[3] for c in cells) * MS - gap
        assert rows(reported_sessions(spark, f"{tmp_path}/run").collect()) == rows(s for s in expected if s[2] <= past)


def test_changed_rules(spark, tables):
    codes = closure_codes(tables)
    expected = []
    for w in read(tables, "waybills"):
        now, then = derive(w, codes, AS_OF), derive(w, codes[:0:-1], AS_OF, 30)
        if now != then:
            expected.append((w["PK"], now[0], then[0], now[1], then[1]))
    assert rows(jobs.rule_change_impact(spark, tables).collect()) == rows(expected)
    assert jobs.rule_change_impact(spark, tables, max_age_days=45, closure_codes=codes).count() == 0


def closing_times(waybills, codes) -> list[tuple]:
    groups = defaultdict(list)
    for w in waybills:
        status, time = derive(w, codes, AS_OF)
        scans = [t for t in (real_time(e, 19) for e in entries(w["PDJ"])) if t]
        closed = real_time(time, 16) if len(time) == 16 else None
        if status in codes and closed and scans:
            service = None if w["SRT"] is None or w["SRT"].split("~")[0] == NA else w["SRT"].split("~")[0]
            hours = (closed - min(scans).replace(second=0)).total_seconds() / 3600
            groups[service, closed.strftime("%Y-%m")].append(hours)
    return [
        (*g, len(h), sum(h) / len(h), sorted(h)[ceil(len(h) / 2) - 1], sorted(h)[-(-len(h) * 9 // 10) - 1])
        for g, h in groups.items()
    ]


def test_closing_times(spark, tables):
    expected = closing_times(read(tables, "waybills"), closure_codes(tables))
    assert rows(jobs.closing_times_by_service(spark, tables).collect()) == rows(expected)


def test_closing_times_filter_by_no_journal_search(spark, small_tables, capsys):
    jobs.closing_times_by_service(spark, small_tables).explain()
    plan = capsys.readouterr().out.splitlines()
    assert not [step for step in plan if "Filter" in step and "instr" in step]


def test_closing_times_without_service_first_scan_or_closing(spark):
    """Made-up waybills: NULL and missing values in each column that counts, and rows that come twice."""
    journals = [None, NA, "", "x~T016~A", "2024-01-02 10:00:30~S001~A|2024-01-03 09:00:00~T016~B", "2024-02-30 10:00:00~T016~B"]
    services = [None, NA, "NA!@#~x", "", "STD~1", "STD"]
    made = [(f"{i}", j, a, None, None, None, None, s, None) for i, (j, a, s) in enumerate(product(journals, [None, "S~1"], services))]
    table = spark.createDataFrame(made + made[::2], WAYBILL_SCHEMA)
    expected = closing_times([dict(zip(WAYBILL_SCHEMA.names, w)) for w in made + made[::2]], ["T016"])
    rules = StatusRules(closure_codes=("T016",))
    got = closing_times_by_service(table, rules, resolve_clock(AS_OF)).collect()
    assert len(got) == 3 and rows(got) == rows(expected)


def test_status_from_cells_follows_the_plain_rules(spark, tables):
    """Keys whose newest cell has several values at one version included: the greatest counts."""
    newest = {text(c["row_key"]): {} for c in read(tables, "waybill_cells")}
    families = ("PDJ", "ABM", "SLT", "DLS", "DTS", "ALK", "SRT", "SRJ")
    for key, family, version, value in live_cells(tables, *families):
        newest[key][family] = max(newest[key].get(family, (version, value)), (version, value))
    codes = closure_codes(tables)
    wide = {k: {f: held[f][1] if f in held else None for f in families} for k, held in newest.items()}
    got = jobs.refresh_status_from_cells(spark, tables)
    assert rows(got.collect()) == rows((k, *derive(w, codes, AS_OF)) for k, w in wide.items())
