"""The status rules as one configurable object.

The defaults are the shipment-tracking rules: eighteen closure codes in
priority order, two hold markers with a 45-day ageing limit, and the sentinel
text that stands for "no value" beside SQL NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, functions as F

# Closure codes, highest priority first.
DEFAULT_CLOSURE_CODES = (
    "T123", "T016", "T026", "T132", "T074", "T000", "T135", "T141", "T021",
    "T025", "T099", "T105", "T070", "T090", "T098", "T188", "T178", "T284",
)

# Hold markers whose first delimited occurrence is aged against the limit.
DEFAULT_MARKER_CODES = ("S015", "S018")

# The eight column families of a waybill row, in table order.
WAYBILL_FAMILIES = ("PDJ", "ABM", "SLT", "DLS", "DTS", "ALK", "SRT", "SRJ")

# Families that the copy job moves into the copy table.
COPY_FAMILIES = ("ALK", "SRT", "SRJ")

# A status table is configuration: refuse to turn anything larger into literals.
MAX_STATUS_CODES = 10_000


@dataclass(frozen=True)
class StatusRules:
    """Constants of the status and status-time rules.

    ``time_offset`` is the distance from the start of an entry's time to the
    leading delimiter of its code; the time text is ``time_width`` characters
    from there.  The ageing test reads ``status_age_width`` characters for
    the status and ``time_age_width`` for the time, which is why a malformed
    eleventh character can age a row for one value and not the other.
    """

    sentinel: str = "NA!@#"
    field_delimiter: str = "~"
    entry_delimiter: str = "|"
    closure_codes: tuple[str, ...] = DEFAULT_CLOSURE_CODES
    marker_codes: tuple[str, ...] = DEFAULT_MARKER_CODES
    max_marker_age_days: int = 45
    time_offset: int = 19
    time_width: int = 16
    status_age_width: int = 16
    time_age_width: int = 10
    retained_prefix_length: int = 3
    inactive_status: str = "I"
    open_status: str = "UD"
    qualifier: str = "CT_COL"
    key: str = "PK"
    journal: str = "PDJ"
    anchors: tuple[str, ...] = ("ABM", "SLT")
    status: str = "DLS"
    status_time: str = "DTS"

    @property
    def retained_prefixes(self) -> tuple[str, ...]:
        """Closure codes without their leading letter: '123', '016', ..."""
        return tuple(code[1:] for code in self.closure_codes)

    def token(self, code: str) -> str:
        """A code as it appears between two field delimiters."""
        return f"{self.field_delimiter}{code}{self.field_delimiter}"


def rules_from_status_codes(status_codes: DataFrame, base: StatusRules | None = None) -> StatusRules:
    """Take closure codes (by priority) and markers from a status code table.

    The table has columns ``code``, ``kind`` and ``priority``.  It is a small
    configuration table; its size is checked before its rows become literals.
    A table without closure codes or without markers is refused: no built-in
    code stands in for one that the table lacks.
    """
    base = base or StatusRules()
    rows = (
        status_codes.where(F.col("kind").isin("closure", "marker"))
        .select("code", "kind", "priority")
        .limit(MAX_STATUS_CODES + 1)
        .collect()
    )
    if len(rows) > MAX_STATUS_CODES:
        raise ValueError(f"status code table has more than {MAX_STATUS_CODES} codes")
    closure = sorted(
        (r for r in rows if r["kind"] == "closure" and r["code"] is not None),
        key=lambda r: (r["priority"] is None, r["priority"], r["code"]),
    )
    markers = sorted(r["code"] for r in rows if r["kind"] == "marker" and r["code"] is not None)
    if not closure or not markers:
        raise ValueError("the status code table holds no closure codes or no markers")
    return replace(base, closure_codes=tuple(r["code"] for r in closure), marker_codes=tuple(markers))
