"""The run's clock.

A run resolves its clock once and hands the same value to every expression,
so status and status time can never disagree about "now".  The clock is
zoneless and becomes literals: a date for ageing and minute text for stamping,
formatted in Python so that no session time zone can shift it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, functions as F


# The pinned clock of the registered reports: every rerun gives the same answer.
REPORT_AS_OF = "2024-03-01 12:00:00"


@dataclass(frozen=True)
class Clock:
    as_of: dt.datetime

    @property
    def date(self) -> Column:
        return F.lit(self.as_of.date())

    @property
    def minute_text(self) -> str:
        return self.as_of.strftime("%Y-%m-%d %H:%M")

    @property
    def timestamp(self) -> Column:
        return F.lit(self.as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def resolve_clock(as_of: str | dt.datetime | dt.date | Clock | None = None) -> Clock:
    """Turn an ``as_of`` argument into a fixed clock; None means the current time."""
    if isinstance(as_of, Clock):
        return as_of
    if as_of is None:
        return Clock(dt.datetime.now().replace(microsecond=0))
    if isinstance(as_of, dt.datetime):
        return Clock(as_of.replace(tzinfo=None))
    if isinstance(as_of, dt.date):
        return Clock(dt.datetime.combine(as_of, dt.time()))
    return Clock(dt.datetime.fromisoformat(str(as_of).strip()))
