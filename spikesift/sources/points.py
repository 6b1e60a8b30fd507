"""The point form of readings: points of a measurement with a tag map, a time and a field struct.

Covers reshaping rows into points, validating raw collector points, copying readings into a point
store and writing anomaly points, each as a plain Spark read, transform and write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesift.sources.tables import ANOMALY_POINTS_SCHEMA, POINT_STORE_SCHEMA


def series_points(
    df: DataFrame,
    measurement: str = "traffic",
    time: str = "starttime",
    tags: list[str] | tuple[str, ...] = ("detector_id",),
    fields: list[str] | tuple[str, ...] = ("count",),
    widen_integers: bool = True,
) -> DataFrame:
    """Reshapes rows into (measurement, tags, time, fields); other columns are dropped.

    ``tags`` maps each tag column's name to its value as text; ``fields`` is a struct with one member
    per field column, integer fields widened to BIGINT. NULL values stay NULL in the map and struct.
    """
    tag_map = F.create_map(*[e for t in tags for e in (F.lit(t), F.col(t).cast("string"))])
    members = []
    for f in fields:
        c = F.col(f)
        if widen_integers and df.schema[f].dataType.typeName() in ("byte", "short", "integer", "long"):
            c = c.cast("long")
        members.append(c.alias(f))
    return df.select(
        F.lit(measurement).alias("measurement"),
        tag_map.alias("tags"),
        F.col(time).alias("time"),
        F.struct(*members).alias("fields"),
    )


REJECT_REASONS = ("wrong measurement", "missing detector tag", "missing count")


def point_verdict(measurement: str = "traffic") -> F.Column:
    """NULL for an accepted point, else the first reason it fails, checked in REJECT_REASONS order."""
    return (
        F.when(~F.coalesce(F.col("measurement") == measurement, F.lit(False)), F.lit(REJECT_REASONS[0]))
        .when(F.col("tags").getItem("detector_id").isNull(), F.lit(REJECT_REASONS[1]))
        .when(F.col("fields.count").isNull(), F.lit(REJECT_REASONS[2]))
    )


def flatten_points(points: DataFrame, measurement: str = "traffic") -> tuple[DataFrame, DataFrame]:
    """Validates raw collector points; returns (accepted, quarantine).

    A point is accepted if its measurement is exactly ``measurement``, its tags hold 'detector_id'
    and fields.count is not NULL; text is compared exactly (no trimming or case folding). Accepted
    points become (time, detector_id tag text, count, received_at), one per (detector_id, time): the
    latest received_at wins, then the larger count. The quarantine keeps every rejected point with
    its ``reason``.
    """
    judged = points.withColumn("reason", point_verdict(measurement))
    quarantine = judged.where(F.col("reason").isNotNull())
    ok = judged.where(F.col("reason").isNull()).select(
        "time",
        F.col("tags").getItem("detector_id").alias("detector_id"),
        F.col("fields.count").alias("count"),
        "received_at",
    )
    return latest_points(ok), quarantine


def latest_points(points: DataFrame) -> DataFrame:
    """One point per (detector_id, time): the latest received_at, then the larger count."""
    best = F.max(F.struct("received_at", "count")).alias("_b")
    out = points.groupBy("detector_id", "time").agg(best)
    return out.select("time", "detector_id", F.col("_b.count").alias("count"), F.col("_b.received_at").alias("received_at"))


def readings_to_points(readings: DataFrame, first_id=None, last_id=None) -> DataFrame:
    """Point-store rows of the readings: NULL counts dropped, one point per detector and time.

    The point kept has the latest loaded_at, then the larger count (the last write wins). The id
    range is inclusive and either end may be open; the filter reaches the Parquet scan.
    """
    r = readings
    if first_id is not None:
        r = r.where(F.col("detector_id") >= F.lit(first_id))
    if last_id is not None:
        r = r.where(F.col("detector_id") <= F.lit(last_id))
    r = r.where(F.col("count").isNotNull())
    best = F.max(F.struct("loaded_at", "count")).alias("_b")
    pts = r.groupBy("detector_id", "starttime").agg(best)
    return pts.select(
        F.lit("traffic").alias("measurement"),
        F.col("detector_id").cast("string").alias("detector_id"),
        F.col("starttime").alias("time"),
        F.col("_b.count").cast("long").alias("count"),
    )


def migrate_to_point_store(readings: DataFrame, target: str, first_id=1, last_id=100) -> DataFrame:
    """Replaces the point store at ``target`` with the points of detectors first_id..last_id.

    Points are range-partitioned by (detector_id, time) and sorted within each file, so the store
    holds each detector's points together and in time order. Only ``target`` is replaced.
    Returns the store as written.
    """
    pts = readings_to_points(readings, first_id, last_id)
    laid_out = pts.repartitionByRange("detector_id", "time").sortWithinPartitions("detector_id", "time")
    laid_out.write.mode("overwrite").parquet(target)
    return read_point_store(readings.sparkSession, target)


def read_point_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POINT_STORE_SCHEMA).parquet(path)


def read_point_series(points: DataFrame, tag: str = "detector_id", time: str = "time") -> DataFrame:
    """Every stored point once, series by series: ordered by the tag text, then time."""
    return points.orderBy(F.col(tag).asc(), F.col(time).asc())


def upsert_points(stored: DataFrame, new: DataFrame, keys=("detector_id", "time")) -> DataFrame:
    """Stored points with every point of ``new`` replacing the one of the same key; others kept.

    Matching is exact: the tag text as it is and the time to the microsecond. Upserting the same
    new points again gives the same rows.
    """
    keep = stored.join(new.select(*keys), list(keys), "left_anti")
    return keep.unionByName(new.select(*stored.columns))


def write_point_version(stored_path: str, new: DataFrame, target: str) -> DataFrame:
    """Writes the upsert of ``new`` into the anomaly points at ``stored_path`` as a new version.

    The new version goes to ``target``, which must differ from the version being read, so a failed
    write never damages the stored one. Returns the new version as written.
    """
    if target.rstrip("/") == stored_path.rstrip("/"):
        raise ValueError("the upsert must write a new version, not over the one it reads")
    spark = new.sparkSession
    stored = spark.read.schema(ANOMALY_POINTS_SCHEMA).parquet(stored_path)
    upsert_points(stored, new).write.mode("overwrite").parquet(target)
    return spark.read.schema(ANOMALY_POINTS_SCHEMA).parquet(target)
