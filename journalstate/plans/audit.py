"""The audit job: stored and newly derived values for requested keys, plus
status counts for the whole table.  It writes nothing.

The requested keys reach the Parquet reader as a pushed ``IN`` filter when
the list is short, so the lookup reads only the row groups that can hold
them; the counts are one scan with a partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from journalstate.functions.clock import Clock
from journalstate.operators.keys import lookup_keys
from journalstate.operators.status import derive_both, status_counts
from journalstate.rules import StatusRules

AUDIT_COLUMNS = ["PK", "PDJ", "ABM", "SLT", "DLS", "DTS", "new_DLS", "new_DTS"]


@dataclass(frozen=True)
class AuditResult:
    rows: DataFrame
    counts: DataFrame


def audit_status_refresh(
    waybills: DataFrame, audit_keys: DataFrame, rules: StatusRules, clock: Clock
) -> AuditResult:
    """Requested rows with new status and time, and new-status counts over the table."""
    status_input = waybills.select(rules.key, rules.journal, *rules.anchors, rules.status, rules.status_time)
    found = lookup_keys(status_input, audit_keys, rules)
    rows = derive_both(found, rules, clock).select(*AUDIT_COLUMNS)
    return AuditResult(rows=rows, counts=status_counts(waybills, rules, clock))
