"""The readings of a whole network in one clean table, whatever kind of sensor or collector they came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikesift.operators.series import CLOSES, OPENS, StoredLags, lag_series, stored_lags, with_bucket_lags
from spikesift.sources.points import point_verdict
from spikesift.sources.results import READINGS, ResultStore
from spikesift.sources.tables import TRAFFIC_SCHEMA
from spikesift.spec import TRAFFIC

SMALLEST, LARGEST = -(2**15), 2**15 - 1
# How many earlier readings are stored with each reading.
DEPTH = 3
HISTORY_SCHEMA = T.StructType(
    [
        *TRAFFIC_SCHEMA.fields,
        *[T.StructField(f"p{i}", T.ShortType()) for i in range(1, DEPTH + 1)],
        T.StructField("elapsed_us", T.LongType()),
        T.StructField(OPENS, T.BooleanType()),
        T.StructField(CLOSES, T.BooleanType()),
    ]
)


def _detector() -> Column:
    """The detector that a point's tag names: '0942' and '942 ' are detector 942. NULL if it isn't a whole number."""
    tag = F.trim(F.col("tags").getItem("detector_id"))
    return F.when(tag.rlike(r"\A[0-9]+\z"), tag.try_cast("long"))


def points_as_readings(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collector points in the columns of readings; returns (readings, quarantine).

    The quarantine keeps every point that is no reading, with the first ``reason`` that applies.
    """
    reason = F.coalesce(
        point_verdict(),
        F.when(_detector().isNull(), "detector tag is no number"),
        F.when(~F.col("fields.count").between(SMALLEST, LARGEST), "count out of range"),
    )
    judged = points.withColumn("reason", reason)
    # A count out of range would fail the cast, also where Spark runs it before the filter.
    readings = judged.where("reason IS NULL").select(
        _detector().alias("detector_id"), F.col("time").alias("starttime"), F.col("fields.count").try_cast("short").alias("count"), F.col("received_at").alias("loaded_at")
    )
    return readings, judged.where("reason IS NOT NULL")


def latest_readings(readings: DataFrame) -> DataFrame:
    """One reading per detector and start time: the latest loaded_at, then the larger count, NULL ranking lowest."""
    best = readings.groupBy("detector_id", "starttime").agg(F.max(F.struct("loaded_at", "count")).alias("best"))
    return best.select("detector_id", "starttime", "best.count", "best.loaded_at")


def store_network(readings: list[DataFrame], points: DataFrame, store: ResultStore, rejected: str) -> DataFrame:
    """Brings tables of readings and collector points into the store's table of readings, and returns it.

    Readings of one detector form one series, whatever their source, with one reading per start time. They
    replace the ones before when all are written. Points that are no readings go to the new folder ``rejected``.
    As the readings are in order when written, each is stored with its history, which ``network_history`` reads.
    """
    rows, quarantine = points_as_readings(points)
    quarantine.write.parquet(rejected)
    for r in readings:
        rows = rows.unionByName(r.select(*rows.columns))
    series = with_bucket_lags(lag_series(rows, TRAFFIC, DEPTH, prev_time=True, dedupe_by=TRAFFIC.tiebreak))
    # Readings without a detector or start time are kept as well, though they belong to no series.
    others = latest_readings(rows.where("detector_id IS NULL OR starttime IS NULL"))
    store.rewrite(READINGS, series.unionByName(others, allowMissingColumns=True))
    return store.read(READINGS)


def network_history(store: ResultStore) -> StoredLags:
    """The history window of all readings that ``store_network`` wrote, for detectors to go over without sorting them."""
    return stored_lags(store.read(READINGS, HISTORY_SCHEMA), TRAFFIC, DEPTH)
