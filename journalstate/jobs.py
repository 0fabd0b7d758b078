"""One function per report or job, each taking a session and a folder of tables.

The folder holds the waybill tables as ``<name>.parquet``.  Each function
reads what it needs with fixed schemas, takes the closure codes and markers
from ``status_codes`` where its result depends on them, and returns a DataFrame; the jobs that write tables
return the published table read back.

Jobs with a clock take ``as_of``.  When it is not given they use the session
setting ``journalstate.as_of`` and otherwise ``DEFAULT_AS_OF``, a pinned
clock, so that a rerun of a report gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from journalstate.functions.clock import REPORT_AS_OF, Clock, resolve_clock
from journalstate.operators import cells as cl
from journalstate.operators import closing, consignments, double_booking, forecast
from journalstate.operators import history as hs
from journalstate.operators import journal as jn
from journalstate.operators import keys as ks
from journalstate.operators import merge as mg
from journalstate.operators import profiles as pf
from journalstate.operators import status as st
from journalstate.operators import summaries
from journalstate.operators.common import spread
from journalstate.plans import maintenance
from journalstate.plans.audit import AuditResult
from journalstate.plans.audit import audit_status_refresh as audit_refresh
from journalstate.rules import COPY_FAMILIES, MAX_STATUS_CODES, WAYBILL_FAMILIES, StatusRules, rules_from_status_codes
from journalstate.sources.storage import new_location, staged
from journalstate.sources.tables import WAYBILL_SCHEMA, load, table_location

DEFAULT_AS_OF = REPORT_AS_OF


def clock_for(spark: SparkSession, as_of: str | dt.datetime | None = None) -> Clock:
    if as_of is None:
        as_of = spark.conf.get("journalstate.as_of", None) or DEFAULT_AS_OF
    return resolve_clock(as_of)


def rules_for(spark: SparkSession, tables_dir: str) -> StatusRules:
    return rules_from_status_codes(load(spark, tables_dir, "status_codes"))


def _known_codes(spark: SparkSession, tables_dir: str) -> list[str]:
    """All status codes, of whatever kind."""
    rows = load(spark, tables_dir, "status_codes").select("code").limit(MAX_STATUS_CODES + 1).collect()
    if len(rows) > MAX_STATUS_CODES:
        raise ValueError(f"status code table has more than {MAX_STATUS_CODES} codes")
    return [r["code"] for r in rows]


def _waybills(spark: SparkSession, tables_dir: str, cpu_heavy: bool = True) -> DataFrame:
    """The waybill table; spread over the cores first when its rows feed journal searches."""
    table = load(spark, tables_dir, "waybills")
    return spread(table) if cpu_heavy else table


# Status derivation and its reports -------------------------------------------


def derive_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each waybill's new delivery status."""
    return st.derive_status(_waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of))


def derive_status_time(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each waybill's new status time text."""
    return st.derive_status_time(_waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of))


def status_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Waybills per new status over the whole table."""
    return st.status_counts(_waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of))


def status_counts_by_label(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Waybills per new status with the code's kind and label."""
    return st.status_counts_by_label(
        _waybills(spark, tables_dir),
        load(spark, tables_dir, "status_codes"),
        rules_for(spark, tables_dir),
        clock_for(spark, as_of),
    )


def status_day_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Waybills per new status and status day."""
    return st.status_day_counts(_waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of))


def status_rule_breakdown(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Waybills per deciding branch of the status rules."""
    return st.status_rule_breakdown(
        _waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of)
    )


def status_transitions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Waybills per (stored status, new status)."""
    return st.status_transitions(_waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of))


def changed_status_rows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Waybills whose refresh would change status or time."""
    return st.changed_status_rows(_waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of))


def refresh_run_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """What a refresh would rewrite, in one row."""
    return st.refresh_run_report(_waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of))


def undelivered_aging(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open waybills by age of their new status time."""
    return st.undelivered_aging(_waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of))


def open_waybills_by_station(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open waybills per station of their last journal entry and age bucket."""
    return st.open_waybills_by_station(
        _waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of)
    )


def station_backlog_by_day(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open waybills per station of their last journal entry and day of that entry."""
    return st.station_backlog_by_day(
        _waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of)
    )


def stale_marker_followups(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Waybills closed because a hold marker aged out, with their last scan."""
    return st.stale_marker_followups(
        _waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of)
    )


def sample_per_status(spark: SparkSession, tables_dir: str, as_of=None, seed: int = 0) -> DataFrame:
    """Up to 20 randomly drawn waybills per new status."""
    return st.sample_per_status(
        _waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of), seed=seed
    )


def preview_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The first 20 waybills by key with their new status."""
    return st.preview_status(_waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of))


def retained_status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waybills whose stored status the rules would keep."""
    return st.retained_status_rows(_waybills(spark, tables_dir, cpu_heavy=False), rules_for(spark, tables_dir))


def status_cells_export(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Write new status and time as cells for a cell-level store; returns the written cells."""
    from journalstate.plans.exports import write_status_cells

    return write_status_cells(
        spark,
        _waybills(spark, tables_dir),
        new_location(spark, "status-cells"),
        rules_for(spark, tables_dir),
        clock_for(spark, as_of),
    )


def changed_status_updates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Write the changed status and time values as family updates; returns the changed rows."""
    from journalstate.plans.exports import write_changed_status

    return write_changed_status(
        spark,
        _waybills(spark, tables_dir),
        new_location(spark, "changed-status"),
        rules_for(spark, tables_dir),
        clock_for(spark, as_of),
    )


def stored_status_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine waybills whose stored status is outside the vocabulary; returns them."""
    from journalstate.plans.exports import quarantine_stored_status

    return quarantine_stored_status(
        spark, _waybills(spark, tables_dir, cpu_heavy=False), new_location(spark, "status-quarantine"), rules_for(spark, tables_dir)
    )


def rule_change_impact(
    spark: SparkSession, tables_dir: str, as_of=None, max_age_days: int = 30, closure_codes: list[str] | None = None
) -> DataFrame:
    """Waybills that would get another status or time under changed rules.

    Without ``closure_codes`` the trial turns the priorities of the status code
    table round and leaves out its first code.
    """
    current = rules_for(spark, tables_dir)
    codes = tuple(reversed(current.closure_codes[1:])) if closure_codes is None else tuple(closure_codes)
    proposed = replace(current, max_marker_age_days=max_age_days, closure_codes=codes)
    return st.rule_change_impact(_waybills(spark, tables_dir), current, proposed, clock_for(spark, as_of))


def closing_times_by_service(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Hours from first scan to closing per service and closing month."""
    return closing.closing_times_by_service(
        _waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of)
    )


def expected_closing_times(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """When each open waybill will close, from how all shipments moved on after the same kind of scan."""
    return forecast.expected_closing_times(
        _waybills(spark, tables_dir), _known_codes(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of)
    )


def double_booked_waybills(spark: SparkSession, tables_dir: str, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of waybills whose journals hold nearly the same scans."""
    return double_booking.double_booked_waybills(_waybills(spark, tables_dir), StatusRules(), min_similarity)


def consignment_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """How far each group of linked waybills is delivered."""
    return consignments.consignment_status(
        _waybills(spark, tables_dir), rules_for(spark, tables_dir), clock_for(spark, as_of)
    )


# Rolling back, repairing and archiving the wide table -----------------------


def rollback_refresh(spark: SparkSession, tables_dir: str, moment: dt.datetime = dt.datetime(2024, 2, 1)) -> DataFrame:
    """The wide table with status and status time as they were at ``moment``."""
    return maintenance.rollback_refresh(
        spark,
        table_location(tables_dir, "waybills"),
        load(spark, tables_dir, "waybill_cells"),
        new_location(spark, "rollback"),
        moment,
        StatusRules(),
    )


def repair_waybill_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table under keys without stray blanks, rows of one waybill merged."""
    return maintenance.repair_waybill_keys(
        spark, table_location(tables_dir, "waybills"), new_location(spark, "repaired-keys"), StatusRules()
    )


def repair_journals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table with mended journals, their scans in time order."""
    return maintenance.repair_waybill_journals(
        spark,
        table_location(tables_dir, "waybills"),
        _known_codes(spark, tables_dir),
        new_location(spark, "repaired-journals"),
        StatusRules(),
    )


def archive_closed_waybills(
    spark: SparkSession, tables_dir: str, as_of=None, keep_days: int = 60, run: str | None = None
) -> DataFrame:
    """Move waybills that closed over ``keep_days`` days ago into an archive; returns the archived rows."""
    archived, _ = maintenance.archive_closed(
        spark,
        table_location(tables_dir, "waybills"),
        run or new_location(spark, "archive"),
        rules_for(spark, tables_dir),
        clock_for(spark, as_of),
        keep_days,
    )
    return archived


# The refresh, copy and audit jobs --------------------------------------------


def refresh_delivery_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Refresh every waybill's status and time into a new key-range table."""
    from journalstate.plans.refresh import refresh_table

    return refresh_table(
        spark,
        table_location(tables_dir, "waybills"),
        new_location(spark, "refresh"),
        rules_for(spark, tables_dir),
        clock_for(spark, as_of),
    )


def refresh_resumable(spark: SparkSession, tables_dir: str, as_of=None, run: str | None = None) -> DataFrame:
    """The refresh written range by range, resumable after a stop; returns the published table."""
    from journalstate.plans.refresh import refresh_table_resumable

    return refresh_table_resumable(
        spark,
        table_location(tables_dir, "waybills"),
        run or new_location(spark, "refresh-resumable"),
        rules_for(spark, tables_dir),
        clock_for(spark, as_of).as_of,
    )


def copy_populated_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy populated ALK, SRT and SRJ cells into the copy table; returns the new copy table."""
    from journalstate.plans.copy import copy_table

    return copy_table(
        spark,
        table_location(tables_dir, "waybills"),
        table_location(tables_dir, "waybill_copies"),
        new_location(spark, "copy"),
        StatusRules(),
    )


def copy_resumable(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """The copy applied family by family, resumable after a stop; returns the final table."""
    from journalstate.plans.copy import copy_table_resumable

    return copy_table_resumable(
        spark,
        table_location(tables_dir, "waybills"),
        table_location(tables_dir, "waybill_copies"),
        run or new_location(spark, "copy-resumable"),
        StatusRules(),
    )


def audit(spark: SparkSession, tables_dir: str, as_of=None) -> AuditResult:
    """Stored and new values of the requested waybills, and the status counts of the whole table."""
    return audit_refresh(
        _waybills(spark, tables_dir),
        load(spark, tables_dir, "audit_keys"),
        rules_for(spark, tables_dir),
        clock_for(spark, as_of),
    )


def audit_status_refresh(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Print the waybills per new status, every status on a line; return the audited rows."""
    result = audit(spark, tables_dir, as_of)
    for status, waybills in result.counts.toLocalIterator():
        print(f"{status}\t{waybills}")
    return result.rows


def backfill_daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2024, 2, 20),
    last_day: dt.date = dt.date(2024, 3, 1),
    run: str | None = None,
) -> DataFrame:
    """Replay each day's cell changes and refresh, from ``first_day`` to ``last_day``."""
    from journalstate.plans.backfill import backfill_daily_refresh as backfill

    return backfill(
        spark,
        table_location(tables_dir, "waybills"),
        table_location(tables_dir, "waybill_cells"),
        run or new_location(spark, "backfill"),
        rules_for(spark, tables_dir),
        first_day,
        last_day,
    )


# Copy reports -----------------------------------------------------------------


def populated_family_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The populated copy cells in long form."""
    return mg.populated_family_rows(_waybills(spark, tables_dir, cpu_heavy=False), StatusRules())


def family_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Populated cells per copied family."""
    return mg.family_counts(_waybills(spark, tables_dir, cpu_heavy=False), StatusRules())


def copy_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a copy would do per family and outcome."""
    return mg.copy_reconciliation(
        _waybills(spark, tables_dir, cpu_heavy=False), load(spark, tables_dir, "waybill_copies"), StatusRules()
    )


def copy_target_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy rows whose key the source no longer has."""
    return mg.copy_target_orphans(
        _waybills(spark, tables_dir, cpu_heavy=False), load(spark, tables_dir, "waybill_copies"), StatusRules()
    )


def copy_families_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy fed by the raw cell export; written to a new location and returned."""
    from journalstate.plans.layout import merge_by_range, read_keyed_table, write_keyed_table

    rules = StatusRules()
    sides = mg.populated_cell_sides(
        load(spark, tables_dir, "waybill_cells"), load(spark, tables_dir, "waybill_copies"), rules
    )
    out = new_location(spark, "copy-from-cells")
    write_keyed_table(merge_by_range(sides, rules, COPY_FAMILIES), out, rules.key, check_keys=False, already_ranged=True)
    return read_keyed_table(spark, out, ["PK", "ALK", "SRT", "SRJ"])


def apply_cell_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the cell change log into the wide table; written to a new location and returned."""
    from journalstate.plans.layout import merge_by_range, read_keyed_table, write_keyed_table

    rules = StatusRules()
    cells = load(spark, tables_dir, "waybill_cells")
    aside = cells.where(~cl.is_counted(WAYBILL_FAMILIES, rules) | F.col("qualifier").isNull() | F.col("family").isNull())
    aside.write.mode("errorifexists").parquet(new_location(spark, "cells-set-aside"))
    sides = mg.cell_sides(_waybills(spark, tables_dir, cpu_heavy=False), cells, rules)
    out = new_location(spark, "apply-cells")
    write_keyed_table(merge_by_range(sides, rules, WAYBILL_FAMILIES), out, rules.key, check_keys=False, already_ranged=True)
    return read_keyed_table(spark, out, list(WAYBILL_SCHEMA.fieldNames()))


# Journal analyses ---------------------------------------------------------------


def priority_closure_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jn.priority_closure_code(_waybills(spark, tables_dir), rules_for(spark, tables_dir))


def closure_code_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jn.closure_code_times(_waybills(spark, tables_dir), rules_for(spark, tables_dir))


def last_entry_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jn.last_entry_times(_waybills(spark, tables_dir), StatusRules())


def stale_markers(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return jn.stale_markers(_waybills(spark, tables_dir), StatusRules(), clock_for(spark, as_of))


def marker_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jn.marker_mentions(_waybills(spark, tables_dir), StatusRules())


def marker_age_histogram(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return jn.marker_age_histogram(_waybills(spark, tables_dir), StatusRules(), clock_for(spark, as_of))


def closure_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jn.closure_conflicts(_waybills(spark, tables_dir), rules_for(spark, tables_dir))


def journal_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jn.journal_entries(_waybills(spark, tables_dir), StatusRules())


def code_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jn.code_frequency(_waybills(spark, tables_dir), StatusRules())


def top_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jn.top_codes(_waybills(spark, tables_dir), StatusRules())


def daily_entry_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jn.daily_entry_volume(_waybills(spark, tables_dir), StatusRules())


def late_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jn.late_entries(_waybills(spark, tables_dir), StatusRules())


def lane_transit_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between stations per (from, to) pair, from consecutive journal scans."""
    return jn.lane_transit_times(_waybills(spark, tables_dir), StatusRules())


def station_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours shipments stay at each station, from consecutive visits in their journals."""
    return jn.station_dwell_times(_waybills(spark, tables_dir), StatusRules())


def entry_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jn.entry_gap_stats(_waybills(spark, tables_dir), StatusRules())


def journal_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waybills per journal defect; defective journals are written to a quarantine table."""
    from journalstate.plans.exports import quarantine_journals

    quarantined = quarantine_journals(
        spark, _waybills(spark, tables_dir), new_location(spark, "journal-quarantine"), StatusRules()
    )
    return jn.journal_quality_report(quarantined)


def journal_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jn.journal_length_quantiles(_waybills(spark, tables_dir), StatusRules())


# Table profiles and key checks -----------------------------------------------------


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.missing_value_profile(_waybills(spark, tables_dir, cpu_heavy=False), StatusRules())


def anchor_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.anchor_profile(_waybills(spark, tables_dir, cpu_heavy=False), StatusRules())


def dts_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.dts_format_profile(_waybills(spark, tables_dir, cpu_heavy=False), StatusRules())


def key_range_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.key_range_bounds(_waybills(spark, tables_dir).select("PK"), "PK")


def validate_waybill_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed keys, written to a quarantine lane beside the clean rows; returns them."""
    from journalstate.plans.exports import split_waybill_keys

    _, quarantined = split_waybill_keys(
        spark, _waybills(spark, tables_dir, cpu_heavy=False), new_location(spark, "key-lanes"), StatusRules()
    )
    return quarantined.select("PK", "trimmed", "clash")


def lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ks.lookup_keys(_waybills(spark, tables_dir, cpu_heavy=False), load(spark, tables_dir, "audit_keys"), StatusRules())


def audit_key_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ks.audit_key_resolution(
        load(spark, tables_dir, "audit_keys"),
        _waybills(spark, tables_dir, cpu_heavy=False),
        load(spark, tables_dir, "waybill_copies"),
        StatusRules(),
    )


# Raw cell export -------------------------------------------------------------------


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "waybill_cells")


def decode_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.decode_cells(_cells(spark, tables_dir))


def cells_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cells_to_wide(_cells(spark, tables_dir), StatusRules())


def wide_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.wide_to_cells(_waybills(spark, tables_dir, cpu_heavy=False), StatusRules())


def dedupe_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.dedupe_cells(_cells(spark, tables_dir))


def latest_cell_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.latest_cell_versions(_cells(spark, tables_dir))


def quarantine_bad_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected cells with their reason, written beside the clean cells; returns the rejected."""
    from journalstate.plans.exports import split_cells

    _, rejected = split_cells(spark, _cells(spark, tables_dir), new_location(spark, "cell-lanes"), StatusRules())
    return rejected


def hot_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = _cells(spark, tables_dir)
    return cl.hot_row_keys(cells, cells.count())


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = StatusRules()
    latest = cl.cells_to_wide(_cells(spark, tables_dir), rules)
    return cl.snapshot_diff(_waybills(spark, tables_dir, cpu_heavy=False), latest, rules)


def conflicting_cell_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.conflicting_cell_versions(_cells(spark, tables_dir))


def dls_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return cl.status_change_history(_cells(spark, tables_dir), StatusRules(), partitions)


def cell_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cell_volume_by_day(_cells(spark, tables_dir))


def approx_distinct_keys_per_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.approx_distinct_keys_per_family(_cells(spark, tables_dir))


def lost_journal_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans that a later write of a journal dropped."""
    return hs.lost_journal_entries(_cells(spark, tables_dir), StatusRules())


def status_when_requested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status that each requested waybill had when it was asked about."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return hs.status_when_requested(
        load(spark, tables_dir, "audit_keys"), _cells(spark, tables_dir), StatusRules(), partitions
    )


def status_stock_by_day(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2023, 10, 1),
    last_day: dt.date = dt.date(2024, 3, 1),
) -> DataFrame:
    """Waybills in each stored status at the end of every day."""
    return hs.status_stock_by_day(_cells(spark, tables_dir), first_day, last_day, StatusRules())


def compact_cell_history(spark: SparkSession, tables_dir: str, keep_from: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """The cell history without versions that no reading at ``keep_from`` or later needs, at a new location."""
    return staged(hs.compacted(_cells(spark, tables_dir), keep_from), "compacted-cells")


def distinct_waybills_any_period(
    spark: SparkSession, tables_dir: str, periods: list[tuple[dt.date, dt.date]] | None = None
) -> DataFrame:
    """About how many different waybills changed per period, from stored daily summaries.

    Without ``periods``: the 7 and the 30 days up to each day from October 2023 to March 1st, 2024.
    """
    if periods is None:
        ends = [dt.date(2023, 10, 1) + dt.timedelta(days=i) for i in range(153)]
        periods = [(end - dt.timedelta(days=n - 1), end) for end in ends for n in (7, 30)]
    location = new_location(spark, "daily-summaries")
    summaries.add_to_summaries(_cells(spark, tables_dir), location)
    return summaries.distinct_waybills(spark, location, periods)


def refresh_status_from_cells(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Status and time derived from the newest live cells of the export."""
    rules = rules_for(spark, tables_dir)
    wide = cl.cells_to_wide(_cells(spark, tables_dir), rules)
    return st.derive_both(wide, rules, clock_for(spark, as_of)).select(
        rules.key, F.col("new_DLS").alias(rules.status), F.col("new_DTS").alias(rules.status_time)
    )


# Streaming ------------------------------------------------------------------------


def stream_cell_upsert(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Wide view of the newest live cells, maintained from the cell export read as a stream."""
    from journalstate.streaming.cells import stream_cells_to_wide

    return stream_cells_to_wide(
        spark, table_location(tables_dir, "waybill_cells"), run or new_location(spark, "stream-wide"), StatusRules()
    )


def stream_copy_families(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """The copy table kept current from streamed ALK, SRT and SRJ cells."""
    from journalstate.streaming.cells import stream_copy_families as run_copy

    return run_copy(
        spark,
        table_location(tables_dir, "waybill_cells"),
        load(spark, tables_dir, "waybill_copies"),
        run or new_location(spark, "stream-copy"),
        StatusRules(),
    )


def stream_status_counts(spark: SparkSession, tables_dir: str, as_of=None, run: str | None = None) -> DataFrame:
    """Per-status counts kept current while cell changes stream into the wide table."""
    from journalstate.streaming.cells import stream_status_counts as run_counts

    return run_counts(
        spark,
        table_location(tables_dir, "waybill_cells"),
        _waybills(spark, tables_dir),
        run or new_location(spark, "stream-counts"),
        rules_for(spark, tables_dir),
        clock_for(spark, as_of),
    )


def stream_refresh_touched_keys(spark: SparkSession, tables_dir: str, as_of=None, run: str | None = None) -> DataFrame:
    """Status and time of the keys touched by streamed cells, against their merged rows."""
    from journalstate.streaming.cells import stream_refresh_touched_keys as run_refresh

    return run_refresh(
        spark,
        table_location(tables_dir, "waybill_cells"),
        _waybills(spark, tables_dir),
        run or new_location(spark, "stream-refresh"),
        rules_for(spark, tables_dir),
        clock_for(spark, as_of),
    )


def waybill_activity_sessions(
    spark: SparkSession, tables_dir: str, gap: dt.timedelta = dt.timedelta(hours=24), run: str | None = None
) -> DataFrame:
    """Bursts of changes per waybill, from the cell export read as a stream."""
    from journalstate.streaming.sessions import stream_activity_sessions

    return stream_activity_sessions(
        spark, table_location(tables_dir, "waybill_cells"), run or new_location(spark, "activity-sessions"), gap
    )
