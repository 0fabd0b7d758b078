"""Rolling back, repairing, archiving and grouping waybills, against plain Python over the same files."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from journalstate import jobs
from journalstate.functions.clock import resolve_clock
from journalstate.operators import components
from journalstate.operators.common import HEAVY_KEYS
from journalstate.operators.components import connected_components
from journalstate.operators.consignments import consignment_status
from journalstate.operators.repair import merge_same_waybill, repair_journals, repaired_journal, shared_keys
from journalstate.plans import maintenance
from journalstate.plans.maintenance import archive_closed, repair_waybill_journals, repair_waybill_keys, rollback_refresh
from journalstate.rules import StatusRules
from journalstate.sources.storage import new_location
from journalstate.sources.tables import WAYBILL_SCHEMA, load, table_location
from tests.compare import rows
from tests.plain_rules import FAMILIES, NA, closure_codes, derive, live_cells, read, real_time

AS_OF = dt.datetime(2024, 3, 1, 12)
RULES = StatusRules()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def as_rows(waybills: list[dict], *more: str) -> list[tuple]:
    return [tuple(w[c] for c in ("PK", *FAMILIES, *more)) for w in waybills]


def test_rollback_restores_what_was_written_since(spark, tables, tmp_path):
    moment = dt.datetime(2024, 2, 1)
    since = int(moment.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    history = defaultdict(list)
    for key, family, version, value in live_cells(tables, "DLS", "DTS"):
        history[key, family].append((version, value))
    expected = read(tables, "waybills")
    for w in expected:
        for family in ("DLS", "DTS"):
            written = history[w["PK"], family]
            if any(version >= since for version, _ in written):
                w[family] = max((x for x in written if x[0] < since), default=(0, None))[1]
    got = jobs.rollback_refresh(spark, tables)
    assert rows(got.collect()) == rows(as_rows(expected))

    got.write.parquet(f"{tmp_path}/once")
    again = rollback_refresh(spark, f"{tmp_path}/once", load(spark, tables, "waybill_cells"), f"{tmp_path}/twice", moment, RULES)
    assert rows(again.collect()) == rows(as_rows(expected))


def merged(group: list[dict], clean: str) -> dict:
    """Rows of one waybill merged by a plain loop."""
    group = sorted(group, key=lambda w: (w["PK"] != clean, w["PK"].encode()))
    held = lambda v: v is not None and v.split("~")[0] != NA
    out = {"PK": clean}
    for f in ("ABM", "SLT", "ALK", "SRT"):
        out[f] = next((w[f] for w in group if held(w[f])), group[0][f])
    source = next((w for w in group if held(w["DLS"])), group[0])
    out["DLS"], out["DTS"] = source["DLS"], source["DTS"]
    for f in ("PDJ", "SRJ"):
        journals = [w[f] for w in group if held(w[f])]
        out[f] = journals[0] if journals else group[0][f]
        known = set(journals[0].split("|")) if journals else set()
        for entry in (e for j in journals[1:] for e in j.split("|")):
            if entry and entry not in known:
                known.add(entry)
                out[f] += "|" + entry
    return out


def test_repaired_keys_merge_rows_of_one_waybill(spark, tables, tmp_path):
    groups = defaultdict(list)
    for w in read(tables, "waybills"):
        groups[w["PK"].strip(" \t")].append(w)
    expected = [merged(g, k) if len(g) > 1 else g[0] | {"PK": k} for k, g in groups.items()]
    got = repair_waybill_keys(spark, table_location(tables, "waybills"), f"{tmp_path}/out", RULES)
    assert rows(got.collect()) == rows(as_rows(expected))
    originals = spark.read.parquet(f"{tmp_path}/out/merged_originals")
    assert originals.count() == sum(len(g) for g in groups.values() if len(g) > 1)


def test_merged_journals_keep_every_scan_once(spark):
    # Journals made up for the test: shared, repeated, empty and missing ones under one number.
    rng = random.Random(5)
    journals = [None, NA, "NA!@#~x", "", "a", "a|b", "b|a|c|", "|d||d|a", "e|c|e"]
    group = []
    for i, key in enumerate(["1", " 1", "1 ", "\t1", "1\t", "  1", "2 ", " 2", "3 "]):
        row = {f: rng.choice([None, NA, f"NA!@#~{i}", f"{f}~{i}"]) for f in FAMILIES}
        group.append(row | {"PK": key, "PDJ": rng.choice(journals), "SRJ": rng.choice(journals)})
    expected = [merged([w for w in group if w["PK"].strip() == k], k) for k in "123"]
    shared = shared_keys(spark.createDataFrame(as_rows(group), WAYBILL_SCHEMA), RULES)
    got = merge_same_waybill(shared, RULES).select("PK", *FAMILIES)
    assert rows(got.collect()) == rows(as_rows(expected))


def mended(journal: str | None, codes: set[str]) -> str | None:
    if journal is None:
        return None
    out = []
    for e in journal.split("|"):
        if e[10:11] in ("T", "_") and real_time(e[:10] + " " + e[11:], 19):
            e = e[:10] + " " + e[11:]
        fields = e.split("~")
        code = "".join(c.upper() if "a" <= c <= "z" else c for c in fields[1]) if len(fields) > 1 else None
        if code in codes:
            e = "~".join([fields[0], code, *(fields[2:] or [""])])
        if e and e not in out:
            out.append(e)
    return "|".join(sorted(out, key=lambda e: real_time(e, 19) or dt.datetime.min))


def test_repaired_journals_are_in_time_order(spark, tables):
    codes = {c["code"] for c in read(tables, "status_codes")}
    expected = read(tables, "waybills")
    for w in expected:
        w["PDJ"], w["SRJ"] = mended(w["PDJ"], codes), mended(w["SRJ"], codes)
    got = jobs.repair_journals(spark, tables)
    assert rows(got.collect()) == rows(as_rows(expected))
    again = repair_journals(got, sorted(codes), RULES)
    assert rows(again.collect()) == rows(as_rows(expected))


def test_repair_reads_the_time_of_an_entry_to_mend_and_to_sort_it_only(spark):
    assert str(repaired_journal(F.col("journal"), ["S001"], RULES)).lower().count("rlike") == 2


def test_repair_of_odd_journals(spark):
    """Made-up journals: pieces of damaged entries in any order."""
    rng = random.Random(3)
    pieces = ["~", "~", "|", "|", "T", "s001", "S001", "t9", "2024-01-02T10:00:00", "2024-01-02_10:00:00", "2024-02-30T10:00:00", "é", " "]
    journals = [None, "", "|", *["".join(rng.choices(pieces, k=rng.randrange(14))) for _ in range(2000)]]
    table = spark.createDataFrame([(j,) for j in journals], "journal string")
    got = table.select("journal", repaired_journal(F.col("journal"), ["S001", "t9"], RULES)).collect()
    assert rows(got) == rows((j, mended(j, {"S001", "t9"})) for j in journals)


def test_rows_are_repaired_in_their_range_and_old_journals_kept(spark, tmp_path, monkeypatch):
    """Made-up journals: damaged, sound, missing and empty ones in either family."""
    journals = [None, NA, "", "||", "2024-01-02 10:00:00~S001~A", "2024-01-02T10:00:00~s001", "b|a|b", "a|"]
    table = [(f"k{i}{j}", p, *[None] * 6, s) for i, p in enumerate(journals) for j, s in enumerate(journals)]
    spark.createDataFrame(table, WAYBILL_SCHEMA).write.parquet(f"{tmp_path}/in")
    repaired = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        repaired.add(1)
        return key

    monkeypatch.setattr(maintenance, "repair_journals", lambda rows, *more: repair_journals(rows.withColumn("PK", counted("PK")), *more))
    got = repair_waybill_journals(spark, f"{tmp_path}/in", ["S001"], f"{tmp_path}/out", RULES)
    assert repaired.value == len(table)
    new = {w[0]: (mended(w[1], {"S001"}), mended(w[8], {"S001"})) for w in table}
    assert rows(got.select("PK", "PDJ", "SRJ").collect()) == rows((k, *v) for k, v in new.items())
    old = spark.read.parquet(f"{tmp_path}/out/old_journals")
    assert old.columns == ["PK", "PDJ", "SRJ"]
    assert rows(old.collect()) == rows((w[0], w[1], w[8]) for w in table if (w[1], w[8]) != new[w[0]])


def smallest_reachable(nodes, links) -> dict:
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_consignments_are_all_linked_waybills(spark, tables):
    waybills = {w["PK"]: w for w in read(tables, "waybills")}
    codes = closure_codes(tables)
    linked = [(k, w["ALK"].split("~")[0]) for k, w in waybills.items() if w["ALK"] is not None]
    group = smallest_reachable(waybills, [(a, b) for a, b in linked if b in waybills and b != NA])
    expected = defaultdict(lambda: [0, 0, 0])
    for k, w in waybills.items():
        status = derive(w, codes, AS_OF)[0]
        for i, counts in enumerate((True, status in codes, status == "UD")):
            expected[group[k]][i] += counts
    got = jobs.consignment_status(spark, tables)
    assert rows(got.collect()) == rows((k, n, c, o, n == c) for k, (n, c, o) in expected.items())


def test_circles_self_links_and_one_large_group(spark):
    links = {"c1": "c2", "c2": "c3", "c3": "c1", "self": "self", "lost": "nowhere", "na": NA}
    links |= {f"x{i:04}": f"x{i + 1:04}" for i in range(60)} | {"x0060": None}
    links |= {f"y{i}": "hub" for i in range(3000)} | {"hub": ""}
    table = [(k, None, None, None, None, None, v if v is None else f"{v}~MST", None, None) for k, v in links.items()]
    got = consignment_status(spark.createDataFrame(table, WAYBILL_SCHEMA), RULES, resolve_clock(AS_OF))
    sizes = {r["consignment"]: r["waybills"] for r in got.collect()}
    assert sizes == {"c1": 3, "self": 1, "lost": 1, "na": 1, "x0000": 61, "hub": 3001}


def test_components_with_more_busy_nodes_than_are_broadcast(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 3 * HEAVY_KEYS) if i % 7] + [(rng.randrange(50), 5000 + i) for i in range(2000)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    nodes = {n for link in links for n in link}
    assert {r["node"]: r["component"] for r in got.collect()} == smallest_reachable(nodes, links)


def test_finished_groups_take_no_part_in_later_rounds(spark, monkeypatch):
    chain = random.Random(5).sample(range(10_000, 10_060), 60)
    links = [(i, i + 1) for i in range(0, 2000, 2)] + list(zip(chain, chain[1:]))
    sizes, staged = [], components.staged

    def counted(df, name):
        out = staged(df, name)
        if name == "links":
            sizes.append(out.count())
        return out

    monkeypatch.setattr(components, "staged", counted)
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    nodes = {n for link in links for n in link}
    assert {r["node"]: r["component"] for r in got.collect()} == smallest_reachable(nodes, links)
    assert sizes[0] == len(links) and max(sizes[1:]) < 60


def test_archive_and_remaining_rows_hold_every_key_once(spark, tables):
    codes = closure_codes(tables)
    due, left = [], []
    for w in read(tables, "waybills"):
        status, time = derive(w, codes, AS_OF)
        day = real_time(time[:10] + " 00:00", 16)
        if status in codes and day and (AS_OF.date() - day.date()).days > 60:
            due.append(w | {"DLS": status, "DTS": time, "closed_on": day.date()})
        else:
            left.append(w)
    rules, source = jobs.rules_for(spark, tables), table_location(tables, "waybills")
    run = new_location(spark, "test-archive")
    assert archive_closed(spark, source, run, rules, AS_OF, max_units=1) is None
    with pytest.raises(ValueError):
        archive_closed(spark, source, run, rules, dt.datetime(2024, 4, 1))
    archived, remaining = archive_closed(spark, source, run, rules)
    assert rows(archived.collect()) == rows(as_rows(due, "closed_on"))
    assert rows(remaining.collect()) == rows(as_rows(left))
    assert rows(jobs.archive_closed_waybills(spark, tables).collect()) == rows(as_rows(due, "closed_on"))
