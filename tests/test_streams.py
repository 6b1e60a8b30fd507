"""Streams fed import by import end equal to the batch queries, also across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spikesift.operators.filters import select_detectors
from spikesift.plans import detect, reports
from spikesift.session import fresh_dir
from spikesift.sources import points as pts
from spikesift.sources.tables import read_table
from spikesift.streaming import continuous


def same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*a.columns).collect()))


def segments(work):
    """How many micro-batches a stream has logged."""
    return sum(name.startswith("batch-") for name in os.listdir(f"{work}/log"))


@pytest.fixture(scope="module")
def imports(spark, sf001):
    """A folder whose traffic table is one file per import day, oldest first, late rows included."""
    t = select_detectors(read_table(spark, sf001, "traffic"), ids=[1, 133, 586, 613])
    folder = fresh_dir(spark, "test-imports")
    days = [r[0] for r in t.select(F.to_date("loaded_at")).distinct().orderBy(1).collect()]
    early, late = days[: len(days) // 2], days[len(days) // 2 :]
    for i, group in enumerate((early, late)):
        part = t.where(F.to_date("loaded_at").isin(group))
        part.repartition(4, F.to_date("loaded_at")).write.mode("append").parquet(f"{folder}/traffic.parquet")
    return folder, t


def test_stream_cascade_matches_batch(spark, imports):
    folder, t = imports
    got = continuous.stream_cascade_detection(spark, folder, fresh_dir(spark, "test-stream"))
    assert same(got, detect.detect_cascade(t))


def test_stream_rise_and_gaps_match_batch(spark, imports):
    folder, t = imports
    assert same(continuous.stream_rise_detection(spark, folder, fresh_dir(spark, "test-stream")), detect.detect_rise(t))
    assert same(continuous.stream_gap_alerts(spark, folder, fresh_dir(spark, "test-stream")), reports.outage_intervals(t))


def test_results_follow_a_backlog_in_steps(spark, imports):
    folder, t = imports
    work = fresh_dir(spark, "test-stream")
    assert same(continuous.stream_cascade_detection(spark, folder, work, files_per_batch=3), detect.detect_cascade(t))
    assert segments(work) > 1
    assert same(continuous.stream_rise_detection(spark, folder, fresh_dir(spark, "test-stream"), files_per_batch=3), detect.detect_rise(t))
    assert same(continuous.stream_gap_alerts(spark, folder, fresh_dir(spark, "test-stream"), files_per_batch=3), reports.outage_intervals(t))


def test_a_backlog_is_recomputed_once(spark, sf001, imports):
    folder, _ = imports
    points = fresh_dir(spark, "test-points")
    read_table(spark, sf001, "sensor_points").repartition(5).write.parquet(f"{points}/sensor_points.parquet")
    read_table(spark, sf001, "anomaly_points").write.parquet(f"{points}/anomaly_points.parquet")
    for stream, source in ((continuous.stream_cascade_detection, folder), (continuous.stream_gap_alerts, folder), (continuous.stream_rise_detection, folder), (continuous.stream_signed_detection_upsert, points)):
        work = fresh_dir(spark, "test-stream")
        stream(spark, source, work)
        assert segments(work) == 1, stream.__name__


def test_stream_restart_from_checkpoint(spark, sf001):
    t = select_detectors(read_table(spark, sf001, "traffic"), ids=[1, 133])
    folder = fresh_dir(spark, "test-restart")
    work = fresh_dir(spark, "test-stream")
    days = [r[0] for r in t.select(F.to_date("loaded_at")).distinct().orderBy(1).collect()]
    t.where(F.to_date("loaded_at") <= days[2]).write.parquet(f"{folder}/traffic.parquet")
    continuous.stream_rise_detection(spark, folder, work)
    t.where(F.to_date("loaded_at") > days[2]).write.mode("append").parquet(f"{folder}/traffic.parquet")
    got = continuous.stream_rise_detection(spark, folder, work)
    assert same(got, detect.detect_rise(t))
    again = continuous.stream_rise_detection(spark, folder, work)
    assert same(again, detect.detect_rise(t))


def test_stream_point_ingest_matches_flatten(spark, sf001):
    got = continuous.stream_point_ingest(spark, sf001, fresh_dir(spark, "test-stream"))
    want, _ = pts.flatten_points(read_table(spark, sf001, "sensor_points"))
    assert same(got, want)


def test_compaction_keeps_the_point_store(spark, sf001):
    """Ingest in two arrivals with a compaction between and after; the content never changes."""
    raw = read_table(spark, sf001, "sensor_points")
    folder = fresh_dir(spark, "test-points")
    work = fresh_dir(spark, "test-stream")
    cut = raw.select(F.percentile_approx("received_at", 0.5)).first()[0]
    raw.where(F.col("received_at") <= cut).write.parquet(f"{folder}/sensor_points.parquet")
    first = continuous.compact_point_store(spark, folder, work)
    want_first, _ = pts.flatten_points(raw.where(F.col("received_at") <= cut))
    assert same(first, want_first)
    raw.where((F.col("received_at") > cut) | F.col("received_at").isNull()).write.mode("append").parquet(
        f"{folder}/sensor_points.parquet"
    )
    handler = continuous.PointIngest(spark, work)
    grown = continuous.stream_point_ingest(spark, folder, work)
    want, _ = pts.flatten_points(raw)
    assert handler.compacted.current() is not None and len(handler.segments_after(handler.compacted.current())) > 0
    assert same(grown, want)
    assert same(handler.compact(), want)
    assert handler.segments_after(handler.compacted.current()) == []
