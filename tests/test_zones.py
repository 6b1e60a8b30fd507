"""Times without zone read, print and group the same in a session whose zone has daylight saving."""

from __future__ import annotations

import datetime as dt

import pytest

from spikesift.operators.series import elapsed
from spikesift.plans import reports
from spikesift.sources.tables import  TRAFFIC_SCHEMA
from tests.test_store import LOADED


@pytest.fixture
def warsaw(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# The clocks go from 02:00 to 03:00, so 02:30 is a time that the zone doesn't have.
TIMES = [dt.datetime(2020, 3, 29, 1, 59), dt.datetime(2020, 3, 29, 2, 30), dt.datetime(2020, 3, 29, 3, 0)]


def test_hours_and_elapsed_times(warsaw):
    r = warsaw.createDataFrame([(1, t, 5, LOADED) for t in TIMES], TRAFFIC_SCHEMA)
    hours = reports.hourly_chart_series(r).selectExpr("CAST(hour AS string)", "n_readings").collect()
    assert sorted(map(tuple, hours)) == [(f"2020-03-29 0{h}:00:00", 1) for h in (1, 2, 3)]
    gaps = {r["starttime"]: r["elapsed_us"] for r in elapsed(r).selectExpr("CAST(starttime AS string) starttime", "elapsed_us").collect()}
    assert gaps == {"2020-03-29 01:59:00": None, "2020-03-29 02:30:00": 31 * 60_000_000, "2020-03-29 03:00:00": 30 * 60_000_000}
