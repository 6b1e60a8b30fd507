"""Declared schemas of the stored tables, and typed readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("detector_id", T.LongType()),
        T.StructField("starttime", T.TimestampNTZType()),
        T.StructField("count", T.ShortType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

EXTRACT_SCHEMA = T.StructType(
    [T.StructField("starttime", T.TimestampNTZType()), T.StructField("count", T.ShortType())]
)

SENSOR_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField(
            "fields",
            T.StructType([T.StructField("count", T.LongType()), T.StructField("speed_kmh", T.DoubleType())]),
        ),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ANOMALY_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("detector_id", T.StringType()),
        T.StructField("diff", T.LongType()),
    ]
)

DETECTED_ANOMALIES_SCHEMA = T.StructType(
    [
        T.StructField("checked_detector_id", T.LongType()),
        T.StructField("measurement_start_time", T.TimestampNTZType()),
        T.StructField("traffic_difference", T.IntegerType()),
        T.StructField("r2_fit_of_trend_in_analytical_window", T.FloatType()),
        T.StructField("is_only_a_potential_anomaly", T.BooleanType()),
        T.StructField("time_elapsed_us", T.LongType()),
        T.StructField("insert_dt", T.TimestampNTZType()),
    ]
)

RUN_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("checked_detector_id", T.LongType()),
        T.StructField("duration_in_seconds", T.FloatType()),
        T.StructField("insert_dt", T.TimestampNTZType()),
        T.StructField("is_total_duration", T.BooleanType()),
    ]
)

POINT_STORE_SCHEMA = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("detector_id", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("count", T.LongType()),
    ]
)

SCHEMAS = {
    "traffic": TRAFFIC_SCHEMA,
    "burst_traffic": TRAFFIC_SCHEMA,
    "traffic_extract": EXTRACT_SCHEMA,
    "sensor_points": SENSOR_POINTS_SCHEMA,
    "anomaly_points": ANOMALY_POINTS_SCHEMA,
    "detected_anomalies": DETECTED_ANOMALIES_SCHEMA,
    "run_ledger": RUN_LEDGER_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads ``<root>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
