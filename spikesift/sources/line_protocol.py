"""Collector points as line protocol text, which time-series databases import.

A line is a measurement with its tags, the fields with their values, and a time in nanoseconds:
``traffic,detector_id=942,site=Main\\ Street count=5i,speed_kmh=88.1 1577836800000000000``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikesift.functions.columns import col_of, epoch_us, plain_number

# Line ends would cut a line in two, and importers disagree on what a backslash in a text means.
UNWRITABLE = r"[\n\r\\]"


def line_verdict() -> Column:
    """NULL for a point that can be written as a line, else the first reason why not."""
    texts = F.concat(F.map_keys("tags"), F.map_values("tags"))
    return (
        F.when(F.coalesce(F.col("measurement"), F.lit("")) == "", "empty measurement")
        .when(F.col("measurement").startswith("#"), "measurement reads as a comment")
        .when(F.col("measurement").rlike(UNWRITABLE), "line end or backslash in measurement")
        .when(F.exists(texts, lambda t: F.coalesce(t.rlike(UNWRITABLE), F.lit(False))), "line end or backslash in a tag")
        .when(F.col("time").isNull(), "missing time")
    )


def _escaped(text, special: str) -> Column:
    return F.regexp_replace(text, f"([{special}])", r"\\$1")


def series_name() -> Column:
    """Measurement and tags as a line begins with them; equal for points of one series only.

    Tags are sorted by the bytes of their keys. Those with an empty key or without a value are left out.
    """
    tags = F.filter(F.map_entries("tags"), lambda t: (t["key"] != "") & (t["value"] != ""))
    pairs = F.transform(F.array_sort(tags), lambda t: F.concat(F.lit(","), _escaped(t["key"], ", ="), F.lit("="), _escaped(t["value"], ", =")))
    return F.concat(_escaped("measurement", ", "), F.array_join(pairs, ""))


def _latest(value) -> Column:
    """The non-NULL value that arrived last, then the larger one."""
    v = col_of(value)
    return F.max(F.when(v.isNotNull(), F.struct("received_at", v.alias("value"))))["value"]


def to_lines(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Points as lines of text; returns (lines, quarantine).

    Points of one measurement, tags and time make one line: each field has its non-NULL value that arrived last.
    A speed that is no finite number counts as NULL, and without any value there is no line. The quarantine
    keeps every point that can't be written, with its ``reason``.
    """
    judged = points.withColumn("reason", line_verdict())
    speed = F.col("fields.speed_kmh")
    # Adding zero turns a negative zero into a plain one.
    finite = F.when(F.abs(speed) < float("inf"), speed + F.lit(0.0))
    ok = judged.where("reason IS NULL").select(series_name().alias("series"), "time", F.col("fields.count").alias("count"), finite.alias("speed"), "received_at")
    merged = ok.groupBy("series", "time").agg(_latest("count").alias("count"), _latest("speed").alias("speed"))
    fields = F.concat_ws(",", F.concat(F.lit("count="), F.col("count").cast("string"), F.lit("i")), F.concat(F.lit("speed_kmh="), plain_number("speed")))
    # Nanoseconds pass 64 bits after the year 2262.
    nanos = (epoch_us("time").cast("decimal(20,0)") * 1000).cast("string")
    lines = merged.where("count IS NOT NULL OR speed IS NOT NULL").select(F.concat_ws(" ", "series", fields, nanos).alias("line"))
    return lines, judged.where("reason IS NOT NULL")


def export_line_protocol(points: DataFrame, target: str, rejected: str) -> DataFrame:
    """Writes the points as text files to ``target`` and those that can't be written to ``rejected``.

    Both must be new folders. Returns the lines as written.
    """
    lines, quarantine = to_lines(points)
    quarantine.write.parquet(rejected)
    lines.write.text(target)
    return points.sparkSession.read.text(target, lineSep="\n").toDF("line")
