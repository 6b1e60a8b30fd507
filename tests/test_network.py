"""Line protocol export and the combined readings of a network, on made-up points."""

from __future__ import annotations

import datetime as dt
import math
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from spikesift.functions.columns import plain_number
from spikesift.operators.series import history_window
from spikesift.session import fresh_dir
from spikesift.sources import line_protocol, network
from spikesift.sources.tables import SENSOR_POINTS_SCHEMA
from tests.test_store import LOADED, T0

LATER = LOADED + dt.timedelta(hours=1)
T0_NS = "1577836800000000000"


def points(spark, rows):
    return spark.createDataFrame(rows, SENSOR_POINTS_SCHEMA)


def test_numbers_print_shortest_without_exponent(spark):
    r = random.Random(3)
    odd = [0.0, 5.0, -5.5, 88.1, 100.0, 0.001, 1e-5, 1e22, 2e23, 8.41e21, 1.7976931348623157e308, 5e-324, 0.1 + 0.2, 123456789.125]
    values = odd + [round(r.uniform(-200, 200), r.randint(0, 6)) for _ in range(300)]
    values += [v for v in (struct.unpack("d", r.randbytes(8))[0] for _ in range(300)) if math.isfinite(v)]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_number("v").alias("text")).collect()
    for v, text in got:
        want = format(Decimal(repr(v)), "f")
        want = want.rstrip("0").rstrip(".") if "." in want else want
        assert float(text) == v and "e" not in text.lower()
        assert len(text) == len(want), (v, text, want)
    assert spark.range(1).select(plain_number(F.lit(None).cast("double"))).first()[0] is None


def test_lines(spark):
    site = {"site": "Main St, a=b", "detector_id": "9", "": "x", "note": "", "lane": None}
    rows = [
        ("traffic", site, T0, (5, 88.1), LOADED),
        ("traffic", {"detector_id": "9", "site": "Main St, a=b"}, T0, (7, None), LATER),
        ("traffic", {"detector_id": "9", "site": "Main St, a=b"}, T0, (6, math.nan), LATER),
        ("a b,c=d", {"é": "1", "z": "2", "Z": "3"}, T0 - dt.timedelta(days=40000, microseconds=1), (None, 1e7), LOADED),
        ("speed", {}, dt.datetime(1970, 1, 1), (-1, math.inf), LOADED),
        ("none", {}, T0, (None, -math.inf), LOADED),
        ("", {}, T0, (1, None), LOADED),
        ("#x", {}, T0, (1, None), LOADED),
        ("x\\", {}, T0, (1, None), LOADED),
        ("x", {"a": "b\r"}, T0, (1, None), LOADED),
        ("x", {"a\n": "b"}, T0, (1, None), LOADED),
    ]
    rejected = fresh_dir(spark, "test-rejected")
    df = points(spark, rows + rows)
    got = sorted(r.line for r in line_protocol.export_line_protocol(df, fresh_dir(spark, "test-lines"), rejected).collect())
    early = (T0 - dt.timedelta(days=40000, microseconds=1) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    assert got == sorted([
        rf"traffic,detector_id=9,site=Main\ St\,\ a\=b count=7i,speed_kmh=88.1 {T0_NS}",
        rf"a\ b\,c=d,Z=3,z=2,é=1 speed_kmh=10000000 {early}000",
        "speed count=-1i 0",
    ])
    assert spark.read.parquet(rejected).count() == 10
