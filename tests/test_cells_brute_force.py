"""Cell reports checked against plain-Python versions over the same files.

The odd tables hold invalid UTF-8, repeated cells, unknown families and
qualifiers, and a hot row key, so they carry most of the edge cases.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from journalstate import jobs
from journalstate.operators.common import ordered_lag
from journalstate.rules import COPY_FAMILIES, WAYBILL_FAMILIES
from tests.compare import rows

NA = "NA!@#"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def read(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def newest_live(cells, families):
    """{key: {family: (version, value)}} for live cells; keys of every cell."""
    out = defaultdict(dict)
    for c in cells:
        k = dec(c["row_key"])
        out.setdefault(k, {})
        f = c["family"]
        if f in families and c["qualifier"] == "CT_COL":
            cand = (c["version"], dec(c["value"]))
            if f not in out[k] or cand > out[k][f]:
                out[k][f] = cand
    return out


def populated(v):
    return v is not None and v.split("~", 1)[0] != NA


def test_decode_cells(spark, tables):
    cells = read(tables, "waybill_cells")
    expected = [(dec(c["row_key"]), c["family"], c["qualifier"], c["version"], dec(c["value"])) for c in cells]
    assert rows(jobs.decode_cells(spark, tables).collect()) == rows(expected)


def test_cells_to_wide(spark, tables):
    newest = newest_live(read(tables, "waybill_cells"), WAYBILL_FAMILIES)
    got = {r["PK"]: r for r in jobs.cells_to_wide(spark, tables).collect()}
    assert set(got) == set(newest)
    for k, fams in newest.items():
        for f in WAYBILL_FAMILIES:
            want = fams.get(f)
            assert got[k][f] == (None if want is None else want[1]), (k, f)


def test_snapshot_diff(spark, tables):
    newest = newest_live(read(tables, "waybill_cells"), WAYBILL_FAMILIES)
    stored = {w["PK"]: w for w in read(tables, "waybills")}
    expected = []
    for k, fams in newest.items():
        if k not in stored:
            continue
        for f, (_, v) in fams.items():
            if stored[k][f] != v:
                expected.append((k, f, stored[k][f], v))
    assert rows(jobs.snapshot_diff(spark, tables).collect()) == rows(expected)


def test_apply_cell_changes(spark, tables):
    newest = newest_live(read(tables, "waybill_cells"), WAYBILL_FAMILIES)
    state = {w["PK"]: dict(w) for w in read(tables, "waybills")}
    for k, fams in newest.items():
        if not fams:
            continue
        row = state.setdefault(k, {"PK": k, **{f: None for f in WAYBILL_FAMILIES}})
        for f, (_, v) in fams.items():
            row[f] = v
    expected = [tuple(r[c] for c in ["PK", *WAYBILL_FAMILIES]) for r in state.values()]
    assert rows(jobs.apply_cell_changes(spark, tables).collect()) == rows(expected)


def test_copy_families_from_cells(spark, tables):
    newest = newest_live(read(tables, "waybill_cells"), COPY_FAMILIES)
    target = {t["PK"]: dict(t) for t in read(tables, "waybill_copies")}
    for k, fams in newest.items():
        pop = {f: v for f, (_, v) in fams.items() if populated(v)}
        if not pop:
            continue
        row = target.setdefault(k, {"PK": k, **{f: None for f in COPY_FAMILIES}})
        row.update(pop)
    expected = [tuple(r[c] for c in ["PK", *COPY_FAMILIES]) for r in target.values()]
    assert rows(jobs.copy_families_from_cells(spark, tables).collect()) == rows(expected)


def test_dls_change_history(spark, tables):
    per_key = defaultdict(set)
    for c in read(tables, "waybill_cells"):
        if c["family"] == "DLS" and c["qualifier"] == "CT_COL":
            per_key[dec(c["row_key"])].add((c["version"], dec(c["value"])))
    expected = []
    for k, cells in per_key.items():
        prev = None
        for i, (v, s) in enumerate(sorted(cells)):
            if i == 0 or s != prev:
                expected.append((k, v, s, prev if i else None))
                prev = s
    assert rows(jobs.dls_change_history(spark, tables).collect()) == rows(expected)


def test_quarantine_bad_cells(spark, tables):
    expected = []
    for c in read(tables, "waybill_cells"):
        key = bytes(c["row_key"])
        reason = None
        if not (len(key) == 11 and all(48 <= b <= 57 for b in key)):
            reason = "bad_key"
        elif c["family"] not in WAYBILL_FAMILIES:
            reason = "unknown_family"
        elif c["qualifier"] != "CT_COL":
            reason = "other_qualifier"
        else:
            try:
                bytes(c["value"]).decode("utf-8")
            except UnicodeDecodeError:
                reason = "bad_utf8"
        if reason:
            expected.append((key, c["family"], c["qualifier"], c["version"], bytes(c["value"]), reason))
    assert rows(jobs.quarantine_bad_cells(spark, tables).collect()) == rows(expected)


def test_approx_distinct_keys_within_five_percent(spark, tables):
    truth = defaultdict(set)
    for c in read(tables, "waybill_cells"):
        truth[c["family"]].add(bytes(c["row_key"]))
    got = {r["family"]: r["approx_keys"] for r in jobs.approx_distinct_keys_per_family(spark, tables).collect()}
    assert set(got) == set(truth)
    for f, keys in truth.items():
        assert abs(got[f] - len(keys)) <= 0.05 * len(keys), f


def test_hot_key_share_matches_counts(spark, tables):
    counts = Counter(bytes(c["row_key"]) for c in read(tables, "waybill_cells"))
    total = sum(counts.values())
    got = jobs.hot_row_keys(spark, tables).collect()
    assert len(got) == min(20, len(counts))
    for r in got:
        assert r["cells"] == counts[bytes(r["row_key"])]
        assert abs(r["share"] - r["cells"] / total) < 1e-12


def test_ordered_lag_over_a_hot_key(spark):
    # Made-up rows: one key holds most of them and spans many range
    # partitions; a NULL key, exact repeats and more partitions than
    # distinct ranges (so some partitions stay empty) are included.
    data = [("hot", t, f"s{t % 7}") for t in range(400)]
    data += [(k, t, f"v{t}") for k in ("a", "b", "zz") for t in (3, 1, 2)]
    data += [(None, t, "n") for t in (5, 4)] + [("b", 1, "v1"), ("hot", 10, "s3")]
    df = spark.createDataFrame(data, "k string, t bigint, s string")
    got = ordered_lag(df, "k", ["t", "s"], "s", "prev", partitions=64, dedupe=True)
    expected = []
    for k in {r[0] for r in data}:
        seq = sorted({(t, s) for kk, t, s in data if kk == k})
        expected += [(k, t, s, seq[i - 1][1] if i else None) for i, (t, s) in enumerate(seq)]
    assert rows(got.select("k", "t", "s", "prev").collect()) == rows(expected)
    kept = ordered_lag(df, "k", ["t", "s"], "s", "prev", partitions=5)
    assert kept.count() == len(data)
