"""Retries, replays and clocks: a step that runs again replaces its own rows and nothing else."""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from spikesift import jobs
from spikesift.operators.series import ordered_series
from spikesift.plans import detect, reports
from spikesift.session import fresh_dir

from spikesift.sources.tables import ANOMALY_POINTS_SCHEMA, SENSOR_POINTS_SCHEMA, TRAFFIC_SCHEMA, read_table
from spikesift.streaming import continuous
from tests.test_store import LOADED, T0, five_detectors


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("compute", [detect.detect_rise, reports.outage_intervals, detect.detect_cascade])
def test_replayed_micro_batch_gives_the_same_result(spark, compute):
    r = five_detectors(spark)
    schema = compute(r).schema
    handler = continuous.RecomputeAffected(spark, fresh_dir(spark, "test-replay"), TRAFFIC_SCHEMA, compute, schema)
    handler(r.where("detector_id < 4"), 0)
    handler(r.where("detector_id > 2"), 1)
    handler(r.where("detector_id > 2"), 1)
    want = compute(r.unionAll(r.where("detector_id = 3")))
    assert rows_of(handler.result.read()) == rows_of(want.select(*schema.fieldNames()))


def test_micro_batch_writes_only_its_own_parts(spark):
    r = five_detectors(spark)
    handler = continuous.RecomputeAffected(spark, fresh_dir(spark, "test-parts"), TRAFFIC_SCHEMA, detect.detect_rise, detect.detect_rise(r).schema)
    handler(r, 0)
    before = handler.result.parts()
    handler(r.where("detector_id = 3"), 1)
    after = handler.result.parts()
    assert len(before) > 1 and set(before.values()) == {0}
    assert [k for k in after if after[k] == 1] == [r.where("detector_id = 3").select(continuous.part_of(F.col("detector_id"))).first()[0]]
    assert handler.result.read().where("detector_id != 3").count() == detect.detect_rise(r.where("detector_id != 3")).count()


@pytest.mark.parametrize(("compute", "at"), [(detect.detect_rise, "starttime"), (reports.outage_intervals, "gap_end")])
def test_daily_imports_recompute_only_their_days(spark, compute, at):
    day, rnd = dt.timedelta(days=1), random.Random(8)
    rows = [(d, T0 + day * k + dt.timedelta(minutes=rnd.randrange(1440)), rnd.randrange(40), LOADED) for d in range(1, 5) for k in range(12) if (d + k) % 4 for _ in range(6)]
    late = [(1, T0 + day * 4 + dt.timedelta(hours=23, minutes=59), 90, LOADED), (2, T0 - day, 5, LOADED), (1, T0 + day * 4, None, LOADED)]
    table = lambda x: spark.createDataFrame(x, TRAFFIC_SCHEMA)
    schema = compute(table(rows)).schema
    handler = continuous.RecomputeNear(spark, fresh_dir(spark, "test-near"), compute, schema, at)
    first, last = ([r for r in rows if (r[1] < T0 + day * 10) == early] for early in (True, False))
    seen = []
    for n, batch_rows in enumerate([first, last, last, late]):
        before = handler.result.parts()
        # The third batch is the second again, as after a stop before its checkpoint.
        handler(table(batch_rows), min(n, 1) if n < 3 else 2)
        after = handler.result.parts()
        seen.append({k for k in after if after[k] != before.get(k)})
        so_far = {0: first, 1: rows, 2: rows, 3: rows + late}[n]
        assert rows_of(handler.result.read()) == rows_of(compute(table(so_far)).select(*schema.fieldNames()))
    start = (T0 - dt.datetime(1970, 1, 1)).days
    assert seen[1] <= {start + 10, start + 11} and seen[2] == set()
    # A late reading changes its own day and its detector's next one with readings.
    assert seen[3] <= {start - 1, start, start + 1, start + 4, start + 5, start + 6}


def test_replayed_upsert_gives_the_same_result(spark):
    points = [("traffic", {"detector_id": "7"}, T0 + dt.timedelta(seconds=90 * i), (50 if i == 30 else i % 2, None), LOADED) for i in range(60)]
    points = spark.createDataFrame(points, SENSOR_POINTS_SCHEMA)
    stored = spark.createDataFrame([(T0, "9", 4)], ANOMALY_POINTS_SCHEMA)
    handler = continuous.SignedUpsert(spark, fresh_dir(spark, "test-replay"), stored)
    handler(points, 0)
    once = rows_of(handler.result.read())
    handler(points, 0)
    assert rows_of(handler.result.read()) == once
    assert len(once) == 3


def test_rejected_points_are_kept_with_their_reason(spark):
    at = dict(time=T0, received_at=LOADED)
    rows = [("traffic", {"detector_id": "1"}, 5), ("Traffic", {}, None), ("traffic", {"lane": "1"}, None), ("traffic", {"detector_id": "1"}, None)]
    folder, rejected = fresh_dir(spark, "test-points"), fresh_dir(spark, "test-rejected")
    spark.createDataFrame([(m, t, at["time"], (n, 1.0), at["received_at"]) for m, t, n in rows], SENSOR_POINTS_SCHEMA).write.parquet(f"{folder}/sensor_points.parquet")
    assert [x["count"] for x in jobs.flatten_points(spark, folder, rejected).collect()] == [5]
    got = spark.read.parquet(rejected)
    assert got.select("reason").distinct().count() == 3
    assert got.columns[:-1] == SENSOR_POINTS_SCHEMA.fieldNames()


def test_rows_are_numbered_once_with_further_columns(spark, sf001):
    t = read_table(spark, sf001, "traffic").withColumn("note", F.lit("x"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        out = ordered_series(t).select("starttime", "detector_id", "seq").toPandas().sort_values("seq")
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (out["seq"].to_numpy() == range(1, len(out) + 1)).all()
    assert out.sort_values(["starttime", "detector_id"], kind="stable")["seq"].is_monotonic_increasing


def test_approximate_cascade_equals_the_exact_one_on_small_histories(spark):
    r = five_detectors(spark)
    assert rows_of(detect.detect_cascade_approx(r)) == rows_of(detect.detect_cascade(r))


def test_relative_rarity(spark, sf001):
    t = read_table(spark, sf001, "traffic")
    got = detect.detect_cascade_relative(t)
    assert got.where("n * 1000 >= n_changes").count() == 0
    fixed = detect.detect_cascade(t).select("detector_id", "starttime", "diff")
    small = got.where("n_changes <= 100000").select("detector_id", "starttime", "diff")
    assert small.exceptAll(fixed).count() == 0
    assert small.count() > 0


def test_episodes_and_hours_hold_every_finding(spark):
    r = five_detectors(spark)
    n = detect.detect_cascade(r).count()
    episodes = reports.anomaly_episodes(r).collect()
    assert sum(e.n_findings for e in episodes) == n
    # Each spike of the made-up series goes up and comes down 90 seconds later.
    assert all((e.episode_end - e.episode_start).seconds == 90 * (e.n_findings - 1) for e in episodes)
    hours = reports.hourly_chart_series(r).collect()
    assert sum(h.n_anomalies for h in hours) == n
    assert sum(h.n_readings for h in hours) == r.count()
    assert sum(h.vehicles for h in hours) == r.agg(F.sum("count")).first()[0]
