"""Jobs that write, resume or stream, and the laws they keep."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from journalstate import jobs
from journalstate.functions.clock import resolve_clock
from journalstate.operators import cells as cl
from journalstate.operators import merge as mg
from journalstate.operators import profiles as pf
from journalstate.operators import status as st
from journalstate.plans.copy import copy_table_resumable
from journalstate.plans.refresh import refresh_table_resumable
from journalstate.sources.storage import new_location
from journalstate.sources.tables import WAYBILL_SCHEMA, load, table_location
from journalstate.streaming import cells as stream
from tests.compare import rows

AS_OF = "2024-03-01 12:00:00"


@pytest.fixture(scope="module")
def tables(small_tables):
    return small_tables


@pytest.fixture(scope="module")
def rules(spark, tables):
    return jobs.rules_for(spark, tables)


def test_refresh_keeps_every_row_and_other_column(spark, tables):
    before = load(spark, tables, "waybills")
    after = jobs.refresh_delivery_status(spark, tables)
    assert after.count() == before.count()
    keep = ["PK", "PDJ", "ABM", "SLT", "ALK", "SRT", "SRJ"]
    assert rows(after.select(*keep).collect()) == rows(before.select(*keep).collect())
    assert after.where("DLS IS NULL OR DTS IS NULL").count() == 0


def test_refresh_is_idempotent(spark, tables, rules):
    clock = resolve_clock(AS_OF)
    once = st.refresh_rows(load(spark, tables, "waybills"), rules, clock)
    twice = st.refresh_rows(once, rules, clock)
    assert rows(once.collect()) == rows(twice.collect())


def test_refresh_resumes_after_a_stop(spark, tables, rules):
    run = new_location(spark, "test-refresh-resume")
    source = table_location(tables, "waybills")
    assert refresh_table_resumable(spark, source, run, rules, AS_OF, max_units=2) is None
    with pytest.raises(ValueError):
        refresh_table_resumable(spark, source, run, rules, "2024-03-02 12:00:00")
    resumed = refresh_table_resumable(spark, source, run, rules)
    straight = jobs.refresh_delivery_status(spark, tables)
    assert rows(resumed.collect()) == rows(straight.collect())


def test_copy_resumes_after_a_stop(spark, tables, rules):
    run = new_location(spark, "test-copy-resume")
    source, target = table_location(tables, "waybills"), table_location(tables, "waybill_copies")
    assert copy_table_resumable(spark, source, target, run, rules, max_units=1) is None
    assert copy_table_resumable(spark, source, target, run, rules, max_units=1) is None
    resumed = copy_table_resumable(spark, source, target, run, rules)
    straight = jobs.copy_populated_families(spark, tables)
    assert rows(resumed.collect()) == rows(straight.collect())


def test_copy_twice_equals_once_and_never_deletes(spark, tables, rules):
    source = load(spark, tables, "waybills")
    target = load(spark, tables, "waybill_copies")
    once = mg.copy_populated(source, target, rules)
    twice = mg.copy_populated(source, once, rules)
    assert rows(once.collect()) == rows(twice.collect())
    assert target.join(once, "PK", "left_anti").count() == 0


def test_copy_without_target_creates_it(spark, tables, rules):
    source = load(spark, tables, "waybills")
    created = mg.copy_populated(source, None, rules)
    assert created.count() == mg.populated_updates(source, rules).count()


def test_empty_update_changes_nothing(spark, tables, rules):
    target = load(spark, tables, "waybill_copies")
    empty = spark.createDataFrame([], target.schema)
    assert rows(mg.copy_populated(empty, target, rules).collect()) == rows(target.collect())


def test_applying_cells_twice_changes_nothing(spark, tables, rules):
    table = load(spark, tables, "waybills")
    cells = load(spark, tables, "waybill_cells")
    once = mg.apply_cell_changes(table, cells, rules)
    twice = mg.apply_cell_changes(once, cells, rules)
    assert rows(once.collect()) == rows(twice.collect())


def test_repeated_keys_are_rejected(spark, rules):
    # Made-up rows: the same key twice in the target.
    target = spark.createDataFrame([("k1", "a", None, None), ("k1", "b", None, None)], "PK string, ALK string, SRT string, SRJ string")
    source = spark.createDataFrame([("k2", "x~y", None, None)], "PK string, ALK string, SRT string, SRJ string")
    with pytest.raises(Exception):
        mg.copy_populated(source, target, rules).collect()


def test_copy_golden_cases(spark, rules):
    # Made-up rows: source ALK, target ALK before, expected target ALK after ("-": no row).
    cases = [
        ("c1", "a~b", "-", "a~b"),
        ("c2", None, "old", "old"),
        ("c3", "NA!@#", "old", "old"),
        ("c4", "NA!@#~x", "-", "-"),
        ("c5", "x~NA!@#", "old", "x~NA!@#"),
        ("c6", "", "old", ""),
        ("c7", "NA!@#|y~z", "-", "NA!@#|y~z"),
        ("c8", "-", "old", "old"),
    ]
    schema = "PK string, ALK string, SRT string, SRJ string"
    source = spark.createDataFrame([(k, s, None, None) for k, s, _, _ in cases if s != "-"], schema)
    target = spark.createDataFrame([(k, t, "keep", "keep") for k, _, t, _ in cases if t != "-"], schema)
    got = {r["PK"]: r for r in mg.copy_populated(source, target, rules).collect()}
    for k, _, t, after in cases:
        if after == "-":
            assert k not in got
        else:
            assert got[k]["ALK"] == after
            assert got[k]["SRT"] == ("keep" if t != "-" else None)


def test_sample_per_status_counts_and_seed(spark, tables, rules):
    clock = resolve_clock(AS_OF)
    table = load(spark, tables, "waybills")
    counts = {r["DLS"]: r["waybills"] for r in st.status_counts(table, rules, clock).collect()}
    a = st.sample_per_status(table, rules, clock, seed=3).collect()
    b = st.sample_per_status(table, rules, clock, seed=3).collect()
    assert sorted(a) == sorted(b)
    got = {}
    for r in a:
        got[r["DLS"]] = got.get(r["DLS"], 0) + 1
    assert got == {s: min(20, c) for s, c in counts.items()}
    status = {r["PK"]: r["DLS"] for r in st.derive_status(table, rules, clock).collect()}
    assert all(status[r["PK"]] == r["DLS"] for r in a)


def test_key_range_bounds_cut_even_ranges(spark, tables):
    keys = sorted(r["PK"] for r in load(spark, tables, "waybills").select("PK").collect())
    bounds = [r["split_key"] for r in pf.key_range_bounds(load(spark, tables, "waybills"), "PK").collect()]
    assert len(bounds) == 4 and bounds == sorted(set(bounds))
    edges = [None, *bounds, None]
    for i in range(5):
        n = sum(1 for k in keys if (edges[i] is None or k >= edges[i]) and (edges[i + 1] is None or k < edges[i + 1]))
        assert 0.15 * len(keys) <= n <= 0.25 * len(keys)


def test_length_quantiles_within_rank_error(spark, tables):
    lengths = sorted(len(r["PDJ"]) for r in load(spark, tables, "waybills").where("PDJ IS NOT NULL").collect())
    n = len(lengths)
    got = {r["q"]: r["chars"] for r in jobs.journal_length_quantiles(spark, tables).collect()}
    assert got[1.0] == lengths[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, v in enumerate(lengths) if v == got[q]]
        assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def _split_cells(tables, parts=4, seed=1):
    """The cell export written as several files in shuffled order, for a stream."""
    table = pq.read_table(os.path.join(tables, "waybill_cells.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    folder = tempfile.mkdtemp(prefix="cells-stream-")
    size = (len(order) + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.take(order[i * size : (i + 1) * size]), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def test_streamed_wide_view_equals_batch(spark, tables, rules):
    folder = _split_cells(tables)
    run = new_location(spark, "test-stream-wide")
    streamed = stream.stream_cells_to_wide(spark, folder, run, rules)
    batch = cl.cells_to_wide(load(spark, tables, "waybill_cells"), rules)
    assert rows(streamed.collect()) == rows(batch.collect())
    again = stream.stream_cells_to_wide(spark, folder, run, rules)
    assert rows(again.collect()) == rows(batch.collect())


def test_streamed_status_counts_equal_batch(spark, tables, rules):
    folder = _split_cells(tables, parts=3, seed=2)
    clock = resolve_clock(AS_OF)
    waybills = load(spark, tables, "waybills")
    streamed = stream.stream_status_counts(spark, folder, waybills, new_location(spark, "test-stream-counts"), rules, clock)
    merged = mg.apply_cell_changes(waybills, load(spark, tables, "waybill_cells"), rules)
    assert rows(streamed.collect()) == rows(st.status_counts(merged, rules, clock).collect())


def test_streamed_touched_keys_refresh(spark, tables, rules):
    folder = _split_cells(tables, parts=3, seed=3)
    clock = resolve_clock(AS_OF)
    waybills = load(spark, tables, "waybills")
    cells = load(spark, tables, "waybill_cells")
    streamed = stream.stream_refresh_touched_keys(spark, folder, waybills, new_location(spark, "test-stream-touch"), rules, clock)
    merged = mg.apply_cell_changes(waybills, cells, rules)
    touched = cells.where(cl.is_counted(cl.WAYBILL_FAMILIES, rules)).select(cl.decode_text(cells["row_key"]).alias("PK")).distinct()
    expected = st.derive_both(merged.join(touched, "PK", "left_semi"), rules, clock).select("PK", "new_DLS", "new_DTS")
    assert rows(streamed.collect()) == rows(expected.collect())


def test_streamed_copy(spark, tables, rules):
    folder = _split_cells(tables, parts=3, seed=4)
    target = load(spark, tables, "waybill_copies")
    streamed = stream.stream_copy_families(spark, folder, target, new_location(spark, "test-stream-copy"), rules)
    newest = {}
    for c in pq.read_table(os.path.join(tables, "waybill_cells.parquet")).to_pylist():
        if c["family"] in ("ALK", "SRT", "SRJ") and c["qualifier"] == "CT_COL":
            v = bytes(c["value"]).decode("utf-8", "replace")
            if v.split("~", 1)[0] == "NA!@#":
                continue
            k = (bytes(c["row_key"]).decode("utf-8", "replace"), c["family"])
            if k not in newest or (c["version"], v) > newest[k]:
                newest[k] = (c["version"], v)
    state = {r["PK"]: r.asDict() for r in target.collect()}
    for (k, f), (_, v) in newest.items():
        state.setdefault(k, {"PK": k, "ALK": None, "SRT": None, "SRJ": None})[f] = v
    expected = [(r["PK"], r["ALK"], r["SRT"], r["SRJ"]) for r in state.values()]
    assert rows(streamed.collect()) == rows(expected)


def test_backfill_resumes_and_matches_a_straight_replay(spark, tables):
    run = new_location(spark, "test-backfill")
    first, last = dt.date(2024, 2, 28), dt.date(2024, 3, 1)
    from journalstate.plans.backfill import backfill_daily_refresh

    rules = jobs.rules_for(spark, tables)
    w, c = table_location(tables, "waybills"), table_location(tables, "waybill_cells")
    assert backfill_daily_refresh(spark, w, c, run, rules, first, last, max_days=1) is None
    resumed = backfill_daily_refresh(spark, w, c, run, rules, first, last)
    straight = backfill_daily_refresh(spark, w, c, new_location(spark, "test-backfill-2"), rules, first, last)
    assert rows(resumed.collect()) == rows(straight.collect())


def test_change_log_reads_earlier_batches_and_skips_replays(spark):
    run = new_location(spark, "test-change-log")
    schema = "PK string, n bigint"
    log = stream.ChangeLog(spark, run)
    for batch_id in (0, 1, 2, 10):
        log.append(batch_id, spark.createDataFrame([(f"k{batch_id}", batch_id)], schema))
    log.append(1, spark.createDataFrame([("replayed", 99)], schema))
    reopened = stream.ChangeLog(spark, run)
    assert sorted(r["n"] for r in reopened.read(schema).collect()) == [0, 1, 2, 10]
    assert sorted(r["n"] for r in reopened.read(schema, before=10).collect()) == [0, 1, 2]
    assert reopened.read(schema, before=0).count() == 0


def _cell_parts(tables, parts, seed):
    """The cell export split into shuffled pieces, to be dropped into a stream folder over time."""
    table = pq.read_table(os.path.join(tables, "waybill_cells.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    size = (len(order) + parts - 1) // parts
    return [table.take(order[i * size : (i + 1) * size]) for i in range(parts)]


def test_folded_stream_equals_batch(spark, tables, rules):
    pieces = _cell_parts(tables, parts=4, seed=5)
    folder = tempfile.mkdtemp(prefix="cells-fold-")
    run = new_location(spark, "test-stream-fold")
    for i in (0, 1):
        pq.write_table(pieces[i], os.path.join(folder, f"part-{i}.parquet"))
    stream.stream_cells_to_wide(spark, folder, run, rules)
    first = stream.fold_cells_to_wide(spark, run, rules)
    half = cl.cells_to_wide(spark.read.parquet(*[os.path.join(folder, f"part-{i}.parquet") for i in (0, 1)]), rules)
    assert rows(first.collect()) == rows(half.collect())
    for i in (2, 3):
        pq.write_table(pieces[i], os.path.join(folder, f"part-{i}.parquet"))
    resumed = stream.stream_cells_to_wide(spark, folder, run, rules)
    batch = cl.cells_to_wide(load(spark, tables, "waybill_cells"), rules)
    assert rows(resumed.collect()) == rows(batch.collect())
    assert rows(stream.fold_cells_to_wide(spark, run, rules).collect()) == rows(batch.collect())


def test_status_counts_continue_from_a_fold(spark, tables, rules):
    pieces = _cell_parts(tables, parts=4, seed=6)
    folder = tempfile.mkdtemp(prefix="cells-fold-counts-")
    run = new_location(spark, "test-stream-fold-counts")
    clock = resolve_clock(AS_OF)
    waybills = load(spark, tables, "waybills")
    for i in (0, 1):
        pq.write_table(pieces[i], os.path.join(folder, f"part-{i}.parquet"))
    stream.stream_status_counts(spark, folder, waybills, run, rules, clock)
    families = cl.WAYBILL_FAMILIES
    empty = spark.createDataFrame([], load(spark, tables, "waybill_cells").schema)
    schema = stream.newest_cells(empty, families, rules, counted_only=True).schema
    start = cl.row_versions(waybills, families, rules, source=mg.BASE)
    assert stream.ChangeLog(spark, f"{run}/changes").fold(start, schema, families, rules) is not None
    for i in (2, 3):
        pq.write_table(pieces[i], os.path.join(folder, f"part-{i}.parquet"))
    streamed = stream.stream_status_counts(spark, folder, waybills, run, rules, clock)
    merged = mg.apply_cell_changes(waybills, load(spark, tables, "waybill_cells"), rules)
    assert rows(streamed.collect()) == rows(st.status_counts(merged, rules, clock).collect())


def test_key_filter_lists_and_joins_alike(spark, tables, rules):
    from journalstate.operators.keys import key_filter

    table = load(spark, tables, "waybills")
    requested = table.select("PK").orderBy("PK").limit(50).unionByName(spark.createDataFrame([("no-such-key",), (None,)], "PK string"))
    listed = key_filter(requested, rules)(table)
    joined = key_filter(requested, rules, inline_limit=2)(table)
    assert listed.count() == 50
    assert rows(listed.collect()) == rows(joined.collect())


def test_audit_hands_over_and_prints_every_status(spark, tables, tmp_path, capsys):
    # Made up for the test: 300 waybills that keep a stored status of their own.
    kept = [(f"{i:011}", "2024-02-05 10:15:00~S001~a", "b", None, f"016-{i}", None, None, None, None) for i in range(300)]
    spark.createDataFrame(kept, WAYBILL_SCHEMA).write.parquet(f"{tmp_path}/waybills.parquet")
    for name in ("audit_keys", "status_codes"):
        load(spark, tables, name).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.audit(spark, str(tmp_path)).counts.count() == 300
    capsys.readouterr()
    jobs.audit_status_refresh(spark, str(tmp_path))
    assert {line.split("\t")[0] for line in capsys.readouterr().out.splitlines()} == {f"016-{i}" for i in range(300)}
