"""Searches over a packed journal string.

A journal is entries ``<time>~<CODE>~<station>[~remark]`` joined by a bar.
The status rules search the string in place rather than parsing it: a code
counts only between two delimiters, a marker's text counts anywhere, and a
time is the slice that starts a fixed distance before a code.  Parsing the
entries would give different answers on malformed journals, so these helpers
stay with positions.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from journalstate.rules import StatusRules

# A zoneless date as the ageing test reads it: yyyy-MM-dd, optionally
# followed by a space or 'T' and anything.
DATE_TEXT = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?\z"


def code_position(j: Column, code: str, rules: StatusRules) -> Column:
    """1-based start of the first delimited occurrence of ``code``; 0 when absent."""
    return F.instr(j, rules.token(code))


def slice_text(j: Column, start: Column, width: int) -> Column:
    """Characters ``start`` .. ``start + width - 1``; 0 acts as 1 and a
    negative start counts from the end.  Positions outside the text drop out."""
    return F.substring(j, start, F.lit(width))


def text_date(text: Column) -> Column:
    """The date at the start of ``text``, or NULL when the text is not one."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def marker_age_days(j: Column, marker: str, as_of_date: Column, width: int, rules: StatusRules) -> Column:
    """Days from the date before the marker's first delimited occurrence to ``as_of``.

    When the marker is absent its position is 0, so the slice starts
    ``time_offset`` characters from the end: the journal's tail is read, as
    the rules do.  NULL when the slice is not a date.
    """
    start = code_position(j, marker, rules) - F.lit(rules.time_offset)
    return F.datediff(as_of_date, text_date(slice_text(j, start, width)))


def is_stale(j: Column, as_of_date: Column, width: int, rules: StatusRules) -> Column:
    """Some marker is older than the ageing limit; unreadable dates are not stale."""
    result = F.lit(False)
    for m in rules.marker_codes:
        age = marker_age_days(j, m, as_of_date, width, rules)
        result = result | F.coalesce(age > F.lit(rules.max_marker_age_days), F.lit(False))
    return result


def last_entry_time(j: Column, rules: StatusRules) -> Column:
    """The first ``time_width`` characters after the journal's last bar."""
    return F.substring(F.substring_index(j, rules.entry_delimiter, -1), 1, rules.time_width)


def winning_code(j: Column, rules: StatusRules) -> Column:
    """struct(code, priority, pos) of the highest-priority delimited closure code.

    NULL when the journal holds none.  ``pos`` is the 1-based start of the
    code's first delimited occurrence.
    """
    options = []
    for rank, code in enumerate(rules.closure_codes, start=1):
        pos = code_position(j, code, rules)
        options.append(
            F.when(pos > 0, F.struct(F.lit(code).alias("code"), F.lit(rank).alias("priority"), pos.alias("pos")))
        )
    return F.coalesce(*options)


def code_time_at(j: Column, pos: Column, rules: StatusRules) -> Column:
    """The time text read ``time_offset`` characters before a code position."""
    return slice_text(j, pos - F.lit(rules.time_offset), rules.time_width)


def last_code_position(j: Column, code: str, rules: StatusRules) -> Column:
    """1-based start of the last delimited occurrence of ``code``; 0 when absent."""
    token = rules.token(code)
    from_end = F.instr(F.reverse(j), token[::-1])
    return F.when(from_end > 0, F.length(j) - from_end - F.lit(len(token)) + F.lit(2)).otherwise(F.lit(0))
