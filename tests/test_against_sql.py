"""Every report with reference SQL equals that SQL on the same tables.

Runs over the small scale and over the odd tables (nulls, repeats, dirty keys).
"""

from __future__ import annotations

import os

import pytest

from journalstate import jobs
from journalstate.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck, rows

JOBS = {
    "derive_status": jobs.derive_status,
    "derive_status_time": jobs.derive_status_time,
    "status_counts": jobs.status_counts,
    "status_counts_by_label": jobs.status_counts_by_label,
    "status_day_counts": jobs.status_day_counts,
    "status_rule_breakdown": jobs.status_rule_breakdown,
    "status_transitions": jobs.status_transitions,
    "changed_status_rows": jobs.changed_status_updates,
    "refresh_run_report": jobs.refresh_run_report,
    "undelivered_aging": jobs.undelivered_aging,
    "open_waybills_by_station": jobs.open_waybills_by_station,
    "station_backlog_by_day": jobs.station_backlog_by_day,
    "stale_marker_followups": jobs.stale_marker_followups,
    "preview_status": jobs.preview_status,
    "refresh_delivery_status": jobs.refresh_delivery_status,
    "restart_refresh_after_stop": jobs.refresh_resumable,
    "retained_status_rows": jobs.retained_status_rows,
    "validate_stored_status": jobs.stored_status_quarantine,
    "audit_status_refresh": jobs.audit_status_refresh,
    "export_status_cells": jobs.status_cells_export,
    "journal_entries": jobs.journal_entries,
    "code_frequency": jobs.code_frequency,
    "approx_top_codes": jobs.top_codes,
    "daily_entry_volume": jobs.daily_entry_volume,
    "late_entries": jobs.late_entries,
    "entry_gap_stats": jobs.entry_gap_stats,
    "station_dwell_times": jobs.station_dwell_times,
    "lane_transit_times": jobs.lane_transit_times,
    "journal_quality_report": jobs.journal_quality_report,
    "priority_closure_code": jobs.priority_closure_code,
    "closure_code_times": jobs.closure_code_times,
    "closure_conflicts": jobs.closure_conflicts,
    "last_entry_time": jobs.last_entry_time,
    "marker_mentions": jobs.marker_mentions,
    "stale_markers": jobs.stale_markers,
    "marker_age_histogram": jobs.marker_age_histogram,
    "missing_value_profile": jobs.missing_value_profile,
    "anchor_profile": jobs.anchor_profile,
    "dts_format_profile": jobs.dts_format_profile,
    "validate_waybill_keys": jobs.validate_waybill_keys,
    "lookup_keys": jobs.lookup_keys,
    "audit_key_resolution": jobs.audit_key_resolution,
    "populated_family_rows": jobs.populated_family_rows,
    "family_counts": jobs.family_counts,
    "copy_reconciliation": jobs.copy_reconciliation,
    "copy_target_orphans": jobs.copy_target_orphans,
    "copy_populated_families": jobs.copy_populated_families,
    "restart_copy_after_stop": jobs.copy_resumable,
    "wide_to_cells": jobs.wide_to_cells,
    "dedupe_cells": jobs.dedupe_cells,
    "latest_cell_versions": jobs.latest_cell_versions,
    "conflicting_cell_versions": jobs.conflicting_cell_versions,
    "hot_row_keys": jobs.hot_row_keys,
    "cell_volume_by_day": jobs.cell_volume_by_day,
}


def test_every_sql_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, tables, name):
    got = JOBS[name](spark, tables)
    expected = duck(tables).execute(REFERENCE_SQL[name]).fetchall()
    actual = got.collect()
    assert rows(actual) == rows(expected), diff(actual, expected)
