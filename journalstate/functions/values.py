"""Predicates on single cells: missing values, sentinels and populated records."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from journalstate.rules import StatusRules


def is_missing(c: Column, rules: StatusRules) -> Column:
    """The cell is NULL or exactly the sentinel.  An empty string is not missing."""
    return F.coalesce(c, F.lit(rules.sentinel)) == F.lit(rules.sentinel)


def is_anchored(cols: list[Column], rules: StatusRules) -> Column:
    """At least one anchor cell is not missing."""
    result = F.lit(False)
    for c in cols:
        result = result | ~is_missing(c, rules)
    return result


def first_field(c: Column, rules: StatusRules) -> Column:
    """The text before the first field delimiter, or the whole text."""
    return F.substring_index(c, rules.field_delimiter, 1)


def is_populated(c: Column, rules: StatusRules) -> Column:
    """A packed record worth copying: not NULL and its first field is not the sentinel.

    NULL cells give false, so the result can be used directly in a filter.
    """
    return F.coalesce(first_field(c, rules) != F.lit(rules.sentinel), F.lit(False))


def has_retained_prefix(status: Column, rules: StatusRules) -> Column:
    """The stored status starts with a closure code's number, such as '016X'."""
    prefix = F.substring(status, 1, rules.retained_prefix_length)
    return F.coalesce(prefix.isin(*rules.retained_prefixes), F.lit(False))


def is_eleven_digit_key(c: Column) -> Column:
    """Exactly eleven ASCII digits."""
    return F.coalesce(c.rlike(r"^[0-9]{11}\z"), F.lit(False))


def trim_blanks(c: Column) -> Column:
    """Strip leading and trailing spaces and tabs, and nothing else."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")
