"""Journal entries as arrays, for analyses outside the status rules.

Entries are the pieces between bars, empty pieces kept.  An entry's time is
its first 19 characters read as ``yyyy-MM-dd HH:mm:ss`` (zoneless), its code
the second '~' field and its station the third.  The helpers return array
columns so that per-journal work (running maxima, neighbouring gaps) runs
inside the row, with no shuffle by waybill.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

from journalstate.rules import StatusRules

ENTRY_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def entries(j: Column, rules: StatusRules) -> Column:
    """Array of entry texts; NULL or sentinel journals have none (empty array)."""
    pieces = F.split(j, re.escape(rules.entry_delimiter), -1)
    return F.when(j.isNull() | (j == F.lit(rules.sentinel)), F.array().cast("array<string>")).otherwise(pieces)


def entry_time(e: Column) -> Column:
    """The entry's first 19 characters as a zoneless timestamp, NULL if not valid."""
    head = F.substring(e, 1, 19)
    return F.when(head.rlike(ENTRY_TIME_TEXT), head.try_cast("timestamp_ntz"))


def entry_field(e: Column, index: int, rules: StatusRules) -> Column:
    """The ``index``-th (0-based) '~' field of an entry, NULL if absent."""
    return F.get(F.split(e, re.escape(rules.field_delimiter), -1), index)


def entry_code(e: Column, rules: StatusRules) -> Column:
    """Text between the first and second '~', to the end without a second; NULL without '~'."""
    return entry_field(e, 1, rules)


def entry_station(e: Column, rules: StatusRules) -> Column:
    return entry_field(e, 2, rules)


def entry_times(j: Column, rules: StatusRules) -> Column:
    return F.transform(entries(j, rules), entry_time)


def entry_codes(j: Column, rules: StatusRules) -> Column:
    return F.transform(entries(j, rules), lambda e: entry_code(e, rules))
