"""Alert lines from findings made up for the test."""

from __future__ import annotations

import datetime as dt

from spikesift.plans import reports

AT = dt.datetime(2020, 1, 2, 3, 4, 5)
LATE = dt.datetime(2020, 1, 2, 3, 4, 5, 250_000)


def lines(df):
    return {(r["detector_id"], r["style"]): r["message"] for r in df.collect()}


def test_cascade_alerts(spark):
    rows = [(7, AT, 1, 2, 3, 90, 60_000_000, None), (8, LATE, None, 5, 4, 12, 93_784_500_000, True)]
    found = spark.createDataFrame(rows, "detector_id long, starttime timestamp_ntz, p1 int, p2 int, p3 int, diff long, gap_us long, potential boolean")
    assert lines(reports.cascade_alert_messages(found)) == {
        (7, "confirmed"): "Anomaly at detector 7 at 2020-01-02 03:04:05: change of 90 from the previous reading; history (3, 2, 1)",
        (8, "potential"): "Potential anomaly at detector 8 at 2020-01-02 03:04:05.250000 after a gap of 0 years 0 mons 1 days 2 hours 3 mins 4.50 secs"
        " (93784500000 us, 93784.5 s): change of 12 from the previous reading; history (4, 5, )",
    }


def test_quartile_alerts(spark):
    found = spark.createDataFrame([(7, AT, "POSITIVE", 90), (8, AT, "NEGATIVE", 0)], "detector_id long, starttime timestamp_ntz, kind string, diff long")
    assert lines(reports.iqr_alert_messages(found)) == {
        (7, "positive"): "Detector 7 at 2020-01-02 03:04:05: POSITIVE outlier, change of 90, unusually large",
        (8, "negative"): "Detector 8 at 2020-01-02 03:04:05: NEGATIVE outlier, change of 0, unusually small",
    }


def test_rise_alerts(spark):
    keyed = spark.createDataFrame([(7, AT, 6)], "detector_id long, starttime timestamp_ntz, diff long")
    assert lines(reports.rise_alert_messages(keyed, keyed.drop("detector_id"))) == {
        (7, "keyed rise"): "Rise at detector 7 at 2020-01-02 03:04:05: up by 6",
        (None, "unkeyed rise"): "Rise at 2020-01-02 03:04:05: up by 6",
    }
