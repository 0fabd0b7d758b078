"""The status rules in plain Python, written from their description, to check the Spark jobs against."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq

NA = "NA!@#"
FAMILIES = ("PDJ", "ABM", "SLT", "DLS", "DTS", "ALK", "SRT", "SRJ")
EPOCH = dt.datetime(1970, 1, 1)


def read(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def text(value: bytes) -> str:
    return bytes(value).decode("utf-8", "replace")


def live_cells(tables: str, *families: str) -> list[tuple]:
    """(key, family, version, value) of the live cells of ``families``."""
    return [
        (text(c["row_key"]), c["family"], c["version"], text(c["value"]))
        for c in read(tables, "waybill_cells")
        if c["family"] in families and c["qualifier"] == "CT_COL"
    ]


def closure_codes(tables: str) -> list[str]:
    rows = [r for r in read(tables, "status_codes") if r["kind"] == "closure"]
    return [r["code"] for r in sorted(rows, key=lambda r: r["priority"])]


def cut(journal: str, start: int, width: int) -> str:
    """``width`` characters from the 1-based ``start``; a negative start counts from the end, 0 is 1."""
    begin = start - 1 if start > 0 else (len(journal) + start if start < 0 else 0)
    return journal[max(begin, 0) : max(begin + width, 0)]


def real_date(value: str) -> dt.date | None:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?", value, re.S):
        return None
    try:
        return dt.date.fromisoformat(value[:10])
    except ValueError:
        return None


def real_time(value: str, width: int) -> dt.datetime | None:
    """``value`` cut to ``width`` characters as a time to the second (19) or minute (16)."""
    shape, form = {19: (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"), 16: (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M")}[width]
    head = value[:width]
    if not re.fullmatch(shape, head):
        return None
    try:
        return dt.datetime.strptime(head, form)
    except ValueError:
        return None


def entries(journal: str | None) -> list[str]:
    return [] if journal is None or journal == NA else journal.split("|")


def derive(row: dict, codes: list[str], as_of: dt.datetime, max_age: int = 45, markers=("S015", "S018")) -> tuple[str, str]:
    """(status, status time) of a waybill."""
    journal = row["PDJ"]
    missing = journal is None or journal == NA
    anchored = any(row[a] not in (None, NA) for a in ("ABM", "SLT"))
    now = as_of.strftime("%Y-%m-%d %H:%M")
    last = "" if journal is None else journal.split("|")[-1][:16]

    def stale(width: int) -> bool:
        found = (real_date(cut(journal, journal.find(f"~{m}~") + 1 - 19, width)) for m in markers)
        return any(day is not None and (as_of.date() - day).days > max_age for day in found)

    if not anchored:
        if missing or not any(m in journal for m in markers):
            return "I", now
        return ("I" if stale(16) else "UD"), (now if stale(10) else last)
    if journal is None:
        return NA, row["DTS"] if row["DTS"] is not None else NA
    if journal == NA:
        return NA, NA
    for code in codes:
        at = journal.find(f"~{code}~") + 1
        if at:
            return code, cut(journal, at - 19, 16)
    if row["DLS"] is not None and row["DLS"][:3] in {c[1:] for c in codes}:
        return row["DLS"], last
    return "UD", last
