"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state.

Each statement reads the tables under their own names (waybills,
waybill_copies, waybill_cells, audit_keys, status_codes) and, where a clock
is involved, uses the pinned report clock.  The tests run each statement
over the same Parquet files and compare its rows with the Spark job's.
Reports with approximate, random or tie-dependent results, and those that
decode invalid UTF-8, have no entry here; the tests check them against
brute-force versions instead.
"""

from __future__ import annotations

from journalstate.operators import cells, journal, keys, merge, profiles, status

REFERENCE_SQL = {
    "derive_status": status.DERIVE_STATUS_SQL,
    "derive_status_time": status.DERIVE_STATUS_TIME_SQL,
    "status_counts": status.STATUS_COUNTS_SQL,
    "status_counts_by_label": status.STATUS_COUNTS_BY_LABEL_SQL,
    "status_day_counts": status.STATUS_DAY_COUNTS_SQL,
    "status_rule_breakdown": status.STATUS_RULE_BREAKDOWN_SQL,
    "status_transitions": status.STATUS_TRANSITIONS_SQL,
    "changed_status_rows": status.CHANGED_STATUS_ROWS_SQL,
    "refresh_run_report": status.REFRESH_RUN_REPORT_SQL,
    "undelivered_aging": status.UNDELIVERED_AGING_SQL,
    "open_waybills_by_station": status.OPEN_WAYBILLS_BY_STATION_SQL,
    "station_backlog_by_day": status.STATION_BACKLOG_BY_DAY_SQL,
    "stale_marker_followups": status.STALE_MARKER_FOLLOWUPS_SQL,
    "preview_status": status.PREVIEW_STATUS_SQL,
    "refresh_delivery_status": status.REFRESH_DELIVERY_STATUS_SQL,
    "restart_refresh_after_stop": status.REFRESH_DELIVERY_STATUS_SQL,
    "retained_status_rows": status.RETAINED_STATUS_ROWS_SQL,
    "validate_stored_status": status.VALIDATE_STORED_STATUS_SQL,
    "audit_status_refresh": status.AUDIT_STATUS_REFRESH_SQL,
    "export_status_cells": status.EXPORT_STATUS_CELLS_SQL,
    "journal_entries": journal.JOURNAL_ENTRIES_SQL,
    "code_frequency": journal.CODE_FREQUENCY_SQL,
    "approx_top_codes": journal.APPROX_TOP_CODES_SQL,
    "daily_entry_volume": journal.DAILY_ENTRY_VOLUME_SQL,
    "late_entries": journal.LATE_ENTRIES_SQL,
    "entry_gap_stats": journal.ENTRY_GAP_STATS_SQL,
    "station_dwell_times": journal.STATION_DWELL_TIMES_SQL,
    "lane_transit_times": journal.LANE_TRANSIT_TIMES_SQL,
    "journal_quality_report": journal.JOURNAL_QUALITY_REPORT_SQL,
    "priority_closure_code": journal.PRIORITY_CLOSURE_CODE_SQL,
    "closure_code_times": journal.CLOSURE_CODE_TIMES_SQL,
    "closure_conflicts": journal.CLOSURE_CONFLICTS_SQL,
    "last_entry_time": journal.LAST_ENTRY_TIME_SQL,
    "marker_mentions": journal.MARKER_MENTIONS_SQL,
    "stale_markers": journal.STALE_MARKERS_SQL,
    "marker_age_histogram": journal.MARKER_AGE_HISTOGRAM_SQL,
    "missing_value_profile": profiles.MISSING_VALUE_PROFILE_SQL,
    "anchor_profile": profiles.ANCHOR_PROFILE_SQL,
    "dts_format_profile": profiles.DTS_FORMAT_PROFILE_SQL,
    "validate_waybill_keys": profiles.VALIDATE_WAYBILL_KEYS_SQL,
    "lookup_keys": keys.LOOKUP_KEYS_SQL,
    "audit_key_resolution": keys.AUDIT_KEY_RESOLUTION_SQL,
    "populated_family_rows": merge.POPULATED_FAMILY_ROWS_SQL,
    "family_counts": merge.FAMILY_COUNTS_SQL,
    "copy_reconciliation": merge.COPY_RECONCILIATION_SQL,
    "copy_target_orphans": merge.COPY_TARGET_ORPHANS_SQL,
    "copy_populated_families": merge.COPY_POPULATED_FAMILIES_SQL,
    "restart_copy_after_stop": merge.COPY_POPULATED_FAMILIES_SQL,
    "wide_to_cells": cells.WIDE_TO_CELLS_SQL,
    "dedupe_cells": cells.DEDUPE_CELLS_SQL,
    "latest_cell_versions": cells.LATEST_CELL_VERSIONS_SQL,
    "conflicting_cell_versions": cells.CONFLICTING_CELL_VERSIONS_SQL,
    "hot_row_keys": cells.HOT_ROW_KEYS_SQL,
    "cell_volume_by_day": cells.CELL_VOLUME_BY_DAY_SQL,
}
