"""Batch runs, store rewrites, upserts, CSV round trips and source checks."""

from __future__ import annotations

import datetime as dt

import pytest
from spikesift.session import fresh_dir
from spikesift.sources import points as pts
from spikesift.sources.readings import SourceSchemaError, scan_readings
from spikesift.sources.tables import (
    ANOMALY_POINTS_SCHEMA,
    SENSOR_POINTS_SCHEMA,
    TRAFFIC_SCHEMA,
    read_table,
)

T0 = dt.datetime(2020, 1, 1)
LOADED = dt.datetime(2020, 2, 1)


def five_detectors(spark):
    rows = []
    for d in range(1, 6):
        for i in range(60):
            v = 100 if i in (20, 41) else (i * 7 + d) % 5
            rows.append((d, T0 + dt.timedelta(seconds=90 * i), v, LOADED))
    return spark.createDataFrame(rows, TRAFFIC_SCHEMA)


def test_upsert_replaces_by_key_and_is_repeatable(spark):
    base = fresh_dir(spark, "test-points")
    stored = spark.createDataFrame([(T0, "1", 5), (T0, "2", 6), (T0 + dt.timedelta(seconds=90), "1", 7)], ANOMALY_POINTS_SCHEMA)
    stored.write.parquet(f"{base}/v1")
    new = spark.createDataFrame([(T0, "1", -9), (T0, "3", 4)], ANOMALY_POINTS_SCHEMA)
    v2 = pts.write_point_version(f"{base}/v1", new, f"{base}/v2")
    got = {(r.detector_id, r.time): r.diff for r in v2.collect()}
    assert got == {("1", T0): -9, ("2", T0): 6, ("1", T0 + dt.timedelta(seconds=90)): 7, ("3", T0): 4}
    v3 = pts.write_point_version(f"{base}/v2", new, f"{base}/v3")
    assert sorted(map(repr, v3.collect())) == sorted(map(repr, v2.collect()))
    with pytest.raises(ValueError):
        pts.write_point_version(f"{base}/v3", new, f"{base}/v3")


def test_scan_rejects_missing_or_lossy_columns(spark):
    base = fresh_dir(spark, "test-scan")
    spark.createDataFrame([(1, T0, 3)], "detector_id long, starttime timestamp_ntz, count int").write.parquet(f"{base}/wide")
    with pytest.raises(SourceSchemaError):
        scan_readings(spark, f"{base}/wide")
    with pytest.raises(SourceSchemaError):
        scan_readings(spark, f"{base}/wide", value="missing")
    spark.createDataFrame([(1, T0, 3)], "sensor int, t timestamp_ntz, n smallint").write.parquet(f"{base}/ok")
    got = scan_readings(spark, f"{base}/ok", key="sensor", time="t", value="n")
    assert got.schema == spark.createDataFrame([], "detector_id bigint, starttime timestamp_ntz, count smallint").schema
    assert got.count() == 1


def test_flatten_quarantines_with_reasons(spark):
    rows = [
        ("traffic", {"detector_id": "1"}, T0, (5, None), T0),
        ("traffic", {"detector_id": "1"}, T0, (6, None), T0 + dt.timedelta(seconds=1)),
        ("Traffic", {"detector_id": "1"}, T0, (7, None), T0),
        ("traffic", {"lane": "2"}, T0, (7, None), T0),
        ("traffic", {"detector_id": "0942"}, T0, (None, 50.0), T0),
        ("traffic", {"detector_id": "0942"}, T0, (3, None), T0),
    ]
    ok, bad = pts.flatten_points(spark.createDataFrame(rows, SENSOR_POINTS_SCHEMA))
    assert sorted((r.detector_id, r["count"]) for r in ok.collect()) == [("0942", 3), ("1", 6)]
    assert sorted(r.reason for r in bad.collect()) == ["missing count", "missing detector tag", "wrong measurement"]


def test_migrate_replaces_only_its_target(spark, sf001):
    base = fresh_dir(spark, "test-migrate")
    t = read_table(spark, sf001, "traffic")
    first = pts.migrate_to_point_store(t, f"{base}/store", 1, 100)
    assert first.select("detector_id").distinct().where("CAST(detector_id AS BIGINT) > 100").count() == 0
    n_one = first.where("detector_id = '1'").count()
    again = pts.migrate_to_point_store(t, f"{base}/store", 1, 1)
    assert [r[0] for r in again.select("detector_id").distinct().collect()] == ["1"]
    assert again.count() == n_one


def test_csv_readings_with_declared_types(spark):
    folder = fresh_dir(spark, "test-csv")
    lines = ["sensor,note,starttime,count", "7,x,2020-01-01 00:01:30,5", "8,,2020-01-01 00:03:00,"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    columns = "sensor long, note string, starttime timestamp_ntz, count short"
    got = scan_readings(spark, folder, key="sensor", fmt="csv", schema=columns, header=True)
    assert [tuple(r) for r in got.orderBy("detector_id").collect()] == [(7, T0 + dt.timedelta(seconds=90), 5), (8, T0 + dt.timedelta(seconds=180), None)]
    wrong = scan_readings(spark, folder, key="sensor", fmt="csv", schema=columns)
    with pytest.raises(Exception, match="MALFORMED"):
        wrong.collect()
