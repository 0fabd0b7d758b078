"""Journal reports on small hand-built journals."""

from __future__ import annotations

import pytest

from journalstate.operators.journal import lane_transit_times, station_dwell_times
from journalstate.rules import StatusRules


# Made-up journals: a repeated station, a bad time, an entry without a
# station, times running backwards, NULL, sentinel and one-entry journals.
JOURNALS = [
    ("k1", "2024-01-01 00:00:00~S001~AAA|2024-01-01 02:00:00~S002~AAA|2024-01-01 05:00:00~S003~BBB"
           "|bad time~S004~CCC|2024-01-01 06:00:00~S005|2024-01-02 05:00:00~T000~AAA"),
    ("k2", "2024-01-02 00:00:00~S001~CCC|2024-01-01 00:00:00~S001~DDD|"),
    ("k3", None),
    ("k4", "NA!@#"),
    ("k5", "2024-01-01 00:00:00~S001~EEE"),
]


def test_dwell_counts_visits_not_entries(spark):
    waybills = spark.createDataFrame(JOURNALS, "PK string, PDJ string")
    got = {r["station"]: (r["visits"], r["mean_hours"], r["min_hours"], r["max_hours"])
           for r in station_dwell_times(waybills, StatusRules()).collect()}
    assert got == {
        "AAA": (1, pytest.approx(5.0), pytest.approx(5.0), pytest.approx(5.0)),
        "BBB": (1, pytest.approx(24.0), pytest.approx(24.0), pytest.approx(24.0)),
        "CCC": (1, pytest.approx(-24.0), pytest.approx(-24.0), pytest.approx(-24.0)),
    }


def test_lanes_run_from_last_scan_to_next_station(spark):
    waybills = spark.createDataFrame(JOURNALS, "PK string, PDJ string")
    got = {(r["from_station"], r["to_station"]): (r["moves"], r["mean_hours"])
           for r in lane_transit_times(waybills, StatusRules()).collect()}
    assert got == {
        ("AAA", "BBB"): (1, pytest.approx(3.0)),
        ("BBB", "AAA"): (1, pytest.approx(24.0)),
        ("CCC", "DDD"): (1, pytest.approx(-24.0)),
    }
