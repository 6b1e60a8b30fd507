"""Loading text dumps: columns by name, every line checked, and the store switched only after a full write."""

from __future__ import annotations

import datetime as dt

import pytest

from spikesift.session import fresh_dir
from spikesift.sources.readings import scan_readings

SKIPPED = "2020-03-29 02:30:00.000001"  # daylight saving skips this hour in Warsaw
LINES = ["detector_id,starttime,count,loaded_at", f"7,{SKIPPED},5,2020-04-01 00:00:00.000000", "8,2020-01-01 00:00:00.000000,,2020-04-01 00:00:00.000000"]
OTHER = ["note,count,loaded_at,detector_id,starttime", f'"a, ""b""",-32768,2020-04-01 00:00:00.000000,9,{SKIPPED}']


def written(spark, *files: list[str]) -> str:
    """A folder with a text file for each list of lines."""
    folder = fresh_dir(spark, "test-dump")
    for lines in files:
        spark.createDataFrame([("\n".join(lines),)], "value string").write.mode("append").text(folder)
    return folder


def rows(df) -> list[tuple]:
    return sorted((r.detector_id, str(r.starttime), r["count"], str(r.loaded_at)) for r in df.selectExpr("detector_id", "CAST(starttime AS string) starttime", "count", "CAST(loaded_at AS string) loaded_at").collect())


AT = "2020-04-01 00:00:00.000000"


def test_scanned_csv_goes_by_name(spark):
    schema = "detector_id long, starttime timestamp_ntz, count short"
    out = scan_readings(spark, written(spark, LINES, OTHER), fmt="csv", schema=schema, header=True)
    assert sorted((r.detector_id, r["count"]) for r in out.collect()) == [(7, 5), (8, None), (9, -32768)]
    assert out.where("detector_id = 7").first().starttime == dt.datetime(2020, 3, 29, 2, 30, 0, 1)
