"""Calibrated fences, trend breaks, stuck counters, spike recall and unusual hours on small made-up series."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from spikesift.plans import detect, reports, stuck
from spikesift.sources.tables import TRAFFIC_SCHEMA, read_table
from spikesift.spec import TRAFFIC
from tests.test_store import LOADED, T0

STEP = dt.timedelta(seconds=90)


def readings(spark, series: dict[int, list], start=T0):
    return spark.createDataFrame([(d, start + STEP * i, v, LOADED) for d, counts in series.items() for i, v in enumerate(counts)], TRAFFIC_SCHEMA)


def restless(n: int = 3000) -> dict[int, list]:
    r = random.Random(6)
    calm = [r.randint(0, 3) for _ in range(n)]
    wild = [r.choice([0, 1, 2, 3] * 8 + [r.randint(9, 90)]) for _ in range(n)]
    flat = [5] * n
    flat[1000], flat[2000] = 50, 60
    return {1: calm, 2: wild, 3: flat, 4: [None, 4]}


def test_calibrated_multipliers(spark):
    series = restless()
    df = readings(spark, series)
    out = detect.detect_cascade_calibrated(df).collect()
    cascade = {(r.detector_id, r.starttime, r.diff) for r in detect.detect_cascade(df).collect()}
    assert out and {(r.detector_id, r.starttime, r.diff) for r in out} == {x for x in cascade if x[2] > {r.detector_id: r.upper for r in out}.get(x[0], 10**9)}
    for d, k, upper in {(r.detector_id, r.k, r.upper) for r in out}:
        change = np.abs(np.diff(series[d]))
        q1, q3 = (int(np.round(x)) for x in np.percentile(change, [25, 75]))
        want = 1.5
        while q3 > q1 and 1000 * (change > q3 + want * (q3 - q1)).sum() > change.size:
            want += 0.5
        assert (k, upper) == (want, q3 + want * (q3 - q1))
    assert max(r.k for r in out) > 1.5


@pytest.mark.parametrize("window", [2, 3, 10])
def test_trend_breaks(spark, window):
    series = restless()
    df = readings(spark, series)
    got = {(r.detector_id, r.starttime): r.expected for r in detect.detect_trend_breaks(df, window).collect()}
    want = {}
    for r in detect.rare_exceedances(df).collect():
        i = (r.starttime - T0) // STEP
        if i >= window:
            line = np.polynomial.Polynomial.fit(range(window), series[r.detector_id][i - window : i], 1)(window)
            if abs(series[r.detector_id][i] - line) > r.upper + 1e-9:
                want[r.detector_id, r.starttime] = line
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in got)
    assert (3, T0 + STEP * 1000) in got
    with pytest.raises(ValueError):
        detect.detect_trend_breaks(df, 1)


@pytest.mark.parametrize("bucket_us", [6 * 3600 * 10**6, 3600 * 10**6, 120 * 10**6])
def test_stuck_counters(spark, bucket_us):
    hour = 40  # readings to exactly an hour later
    runs = [7] * (hour + 1) + [8] * hour + [None] * 50 + [0] * 700 + [-1] + [0] * (hour + 5)
    rows = [(1, T0 + STEP * i, v, LOADED) for i, v in enumerate(runs)]
    # A gap of three minutes ends a run; an older import of a reading doesn't count, nor does a repeated row.
    rows += [(2, T0 + STEP * (i + (i > 60)), 3, LOADED) for i in range(120)] + [(2, T0 + STEP * 5, 9, T0), (2, T0, 3, LOADED)]
    out = stuck.stuck_counter_runs(spark.createDataFrame(rows, TRAFFIC_SCHEMA).repartition(3), spec=TRAFFIC.with_(bucket_us=bucket_us)).collect()
    got = sorted((r.detector_id, (r.run_start - T0) // STEP, (r.run_end - T0) // STEP, r["count"], r.n_readings) for r in out)
    assert got == [(1, 0, 40, 7, 41), (1, 131, 830, 0, 700), (1, 832, 876, 0, 45), (2, 0, 60, 3, 61), (2, 62, 120, 3, 59)]


def test_unusual_hours(spark):
    monday = dt.datetime(2020, 1, 6)
    days = [i for i in range(60)]
    level = lambda d, i: 90 if i == 28 else 0 if (d, i) == (1, 35) else 10 + (i % 3) + 40 * (i % 7 > 4)
    rows = [(d, monday + dt.timedelta(days=i, hours=8, minutes=m), level(d, i), LOADED) for d in (1, 2) for i in days for m in (0, 30)]
    rows += [(1, monday + dt.timedelta(days=3, hours=8, minutes=1), bad, LOADED) for bad in (-1, 32767, None)] + rows[:5]
    out = reports.unusual_hours(spark.createDataFrame(rows, TRAFFIC_SCHEMA)).collect()
    got = Counter((r.detector_id, (r.hour - monday).days, r.kind, r.mean_count, r.n_others) for r in out)
    assert got == Counter([(1, 28, "high", 90.0, 1), (2, 28, "high", 90.0, 1), (1, 35, "low", 0.0, 0)])


@pytest.mark.parametrize("report", [stuck.stuck_counter_runs, reports.unusual_hours])
def test_readings_are_gone_through_once(spark, report):
    plan = report(readings(spark, {1: [1, 2, 3]}))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 1


def test_new_jobs_keep_their_laws(spark, sf001):
    t = read_table(spark, sf001, "traffic")
    rare = detect.rare_exceedances(t).selectExpr("detector_id", "starttime", "d AS diff")
    breaks = detect.detect_trend_breaks(t).select("detector_id", "starttime", "diff")
    assert breaks.count() > 0 and breaks.exceptAll(rare).count() == 0
    calibrated = detect.detect_cascade_calibrated(t)
    assert calibrated.select("detector_id", "starttime", "diff").exceptAll(detect.detect_cascade(t).select("detector_id", "starttime", "diff")).count() == 0
    assert stuck.stuck_counter_runs(t.union(t)).exceptAll(stuck.stuck_counter_runs(t)).count() == 0
