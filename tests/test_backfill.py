"""The daily replay against plain Python over the same files, and what it writes."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from journalstate import jobs
from journalstate.plans.backfill import backfill_daily_refresh
from journalstate.rules import StatusRules
from journalstate.sources.tables import CELL_SCHEMA, WAYBILL_SCHEMA
from tests.compare import rows
from tests.plain_rules import FAMILIES, closure_codes, derive, live_cells, read

FIRST, LAST = dt.date(2024, 2, 26), dt.date(2024, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_plain_rules_day_by_day(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    codes = closure_codes(tables)
    state = {w["PK"]: w for w in read(tables, "waybills")}
    cells = sorted(live_cells(tables, *FAMILIES), key=lambda c: (c[2], c[3]))
    start = 0
    for n in range((LAST - FIRST).days + 1):
        noon = dt.datetime.combine(FIRST + dt.timedelta(days=n), dt.time(12))
        end = int((noon + dt.timedelta(hours=12)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        for key, family, version, value in cells:
            if start <= version < end:
                state.setdefault(key, {"PK": key} | dict.fromkeys(FAMILIES))[family] = value
        for w in state.values():
            w["DLS"], w["DTS"] = derive(w, codes, noon)
        start = end
    got = jobs.backfill_daily_refresh(spark, tables, FIRST, LAST)
    assert rows(got.collect()) == rows(tuple(w[c] for c in ("PK", *FAMILIES)) for w in state.values())


def test_more_days_do_not_write_the_whole_table_again(spark, tmp_path):
    rng = random.Random(3)
    table = [(f"{i:011}", f"2024-02-01 10:00:00~S{rng.getrandbits(2000):x}~X", "a", *[None] * 6) for i in range(4000)]
    spark.createDataFrame(table, WAYBILL_SCHEMA).write.parquet(f"{tmp_path}/waybills")
    spark.createDataFrame([], CELL_SCHEMA).write.parquet(f"{tmp_path}/cells")

    def size(folder):
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(f"{tmp_path}/{folder}") for f in files)

    paths = [f"{tmp_path}/{name}" for name in ("waybills", "cells", "run")]
    result = backfill_daily_refresh(spark, *paths, StatusRules(), FIRST, LAST)
    assert result.count() == len(table)
    assert size("run") < 3 * size("waybills")
