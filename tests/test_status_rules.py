"""Hand-traced rows for every status rule and its edge cases.

All rows are made up for the test; some journals are malformed on purpose.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from journalstate.functions.clock import resolve_clock
from journalstate.functions.status import with_status
from journalstate.rules import StatusRules
from journalstate.sources.tables import string_schema

NA = "NA!@#"
AS_OF = dt.datetime(2024, 3, 1, 12, 0, 0)

# [PK, PDJ, ABM, SLT, DLS, DTS, expected DLS, expected DTS]
GOLDEN = [
    ["g01", None, None, None, None, None, "I", "2024-03-01 12:00"],
    ["g02", NA, NA, NA, "123", "2024-01-02 03:04", "I", "2024-03-01 12:00"],
    ["g03", "2024-02-20 09:00:00~S001~a", None, NA, None, None, "I", "2024-03-01 12:00"],
    ["g04", "2024-02-20 09:00:00~T123~a", NA, None, None, None, "I", "2024-03-01 12:00"],
    ["g05", "2024-01-15 23:59:59~S015~a", None, None, None, None, "I", "2024-03-01 12:00"],
    ["g06", "2024-01-16 00:00:00~S015~a", None, None, None, None, "UD", "2024-01-16 00:00"],
    ["g07", "2024-02-25 08:00:00~S015~a|2024-01-10 08:00:00~S018~b", None, None, None, None, "I", "2024-03-01 12:00"],
    ["g08", "2024-01-05 08:00:00~S015~a|2024-02-28 08:00:00~S015~b", None, None, None, None, "I", "2024-03-01 12:00"],
    ["g09", "2024-02-28 08:00:00~S018~a|2024-01-05 07:30:00~S018~b", None, None, None, None, "UD", "2024-01-05 07:30"],
    ["g10", "2024-01-02 08:00:00~S001~xS015x", None, None, None, None, "UD", "2024-01-02 08:00"],
    ["g11", "2024-02-28 08:00:00~S015~2023-01-01 00:00:00", None, None, None, None, "I", "2024-03-01 12:00"],
    ["g12", "2024-01-05_08:00:00~S015~a", None, None, None, None, "UD", "2024-03-01 12:00"],
    ["g13", None, "b", None, "123", "2024-01-02 03:04", NA, "2024-01-02 03:04"],
    ["g14", None, None, "s", None, None, NA, NA],
    ["g15", NA, "b", None, "123", "2024-01-02 03:04", NA, NA],
    ["g16", "2024-02-01 10:00:00~T284~a|2024-02-02 11:00:00~T016~b|2024-02-03 12:00:00~T000~c", "b", "s", None, None, "T016", "2024-02-02 11:00"],
    ["g17", "2024-02-05 10:15:59~T000~a|2024-02-01 09:00:00~T000~b", NA, "s", "123", None, "T000", "2024-02-05 10:15"],
    ["g18", "2024-02-05 10:15:00~T123", "b", None, None, None, "UD", "2024-02-05 10:15"],
    ["g19", "2024-02-05 10:15:00~S001~a", "b", None, "016X", "2024-01-02 03:04", "016X", "2024-02-05 10:15"],
    ["g20", "2024-02-05 10:15:00~S001~a", "b", None, "T123", "2024-01-02 03:04", "UD", "2024-02-05 10:15"],
    ["g21", "2024-02-05 10:15:00~S001~a|", "b", None, "I", None, "UD", ""],
    ["g22", "", "", None, None, None, "UD", ""],
    ["g23", "2023-01-01 00:00:00~S015~a", "NA!@#~x", None, NA, None, "UD", "2023-01-01 00:00"],
    ["g24", "x~T123~abcdefghijklmnopqrstuvwxyz", "b", None, None, None, "T123", "jklmnopqrstuvwxy"],
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [tuple(r[:6]) for r in GOLDEN]
    df = spark.createDataFrame(rows, string_schema(["PK", "PDJ", "ABM", "SLT", "DLS", "DTS"]))
    out = with_status(df, StatusRules(), resolve_clock(AS_OF), status_out="new_DLS", time_out="new_DTS", rule_out="rule")
    return {r["PK"]: r for r in out.collect()}


@pytest.mark.parametrize("row", GOLDEN, ids=[r[0] for r in GOLDEN])
def test_golden_status_and_time(golden, row):
    got = golden[row[0]]
    assert (got["new_DLS"], got["new_DTS"]) == (row[6], row[7])


def test_refresh_is_idempotent_for_a_fixed_clock(spark):
    rows = [tuple(r[:6]) for r in GOLDEN]
    df = spark.createDataFrame(rows, string_schema(["PK", "PDJ", "ABM", "SLT", "DLS", "DTS"]))
    clock = resolve_clock(AS_OF)
    once = with_status(df, StatusRules(), clock, status_out="DLS", time_out="DTS")
    twice = with_status(once, StatusRules(), clock, status_out="DLS", time_out="DTS")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_higher_priority_wins_in_either_order(spark):
    rules = StatusRules()
    codes = rules.closure_codes
    rows = []
    for i, hi in enumerate(codes):
        for lo in codes[i + 1 :]:
            for first, second in ((hi, lo), (lo, hi)):
                pdj = f"2024-02-01 10:00:00~{first}~a|2024-02-02 10:00:00~{second}~b"
                rows.append((f"{first}-{second}", pdj, "b", None, None, None, hi))
    df = spark.createDataFrame(
        rows, "PK string, PDJ string, ABM string, SLT string, DLS string, DTS string, expect string"
    )
    out = with_status(df, rules, resolve_clock(AS_OF), status_out="new_DLS")
    assert out.where("new_DLS <> expect").count() == 0


def test_status_plan_runs_in_the_jvm(spark, capsys):
    rows = [tuple(r[:6]) for r in GOLDEN]
    df = spark.createDataFrame(rows, string_schema(["PK", "PDJ", "ABM", "SLT", "DLS", "DTS"]))
    out = with_status(df, StatusRules(), resolve_clock(AS_OF), status_out="DLS", time_out="DTS")
    out.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "Exchange" not in plan


def test_a_closure_code_is_located_only_in_journals_that_hold_it(spark, capsys):
    rules = StatusRules(closure_codes=("T123", "T016"))
    table = spark.createDataFrame([], string_schema(("PK", "PDJ", "ABM", "SLT", "DLS", "DTS")))
    with_status(table, rules, resolve_clock(AS_OF), status_out="new").explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    for code in rules.closure_codes:
        located = f"instr(PDJ, ~{code}~)"
        assert plan.count(located) == plan.count(f"CASE WHEN Contains(PDJ, ~{code}~) THEN {located} ELSE 0 END") > 0
