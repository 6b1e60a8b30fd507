"""Scanning a readings source into the (detector_id, starttime, count) layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikesift.sources.dumps import read_csv_strictly

READING_TYPES = {"detector_id": T.LongType(), "starttime": T.TimestampNTZType(), "count": T.ShortType()}

# Source types that convert to each target type without loss.
_LOSSLESS = {
    "detector_id": (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    "starttime": (T.TimestampNTZType,),
    "count": (T.ShortType, T.ByteType),
}


class SourceSchemaError(ValueError):
    """The source lacks a named column or holds it in a type that would not convert without loss."""


def check_reading_columns(schema: T.StructType, key: str, time: str, value: str) -> None:
    fields = {f.name: f.dataType for f in schema.fields}
    for target, name in (("detector_id", key), ("starttime", time), ("count", value)):
        if name not in fields:
            raise SourceSchemaError(f"source has no column {name!r} for {target}")
        if not isinstance(fields[name], _LOSSLESS[target]):
            raise SourceSchemaError(
                f"column {name!r} is {fields[name].simpleString()}, which does not convert to "
                f"{READING_TYPES[target].simpleString()} without loss"
            )


def project_readings(df: DataFrame, key: str = "detector_id", time: str = "starttime", value: str = "count") -> DataFrame:
    """Projects a DataFrame to (detector_id BIGINT, starttime TIMESTAMP_NTZ, count SMALLINT), checked first."""
    check_reading_columns(df.schema, key, time, value)
    return df.select(
        F.col(key).cast("long").alias("detector_id"),
        F.col(time).cast("timestamp_ntz").alias("starttime"),
        F.col(value).cast("short").alias("count"),
    )


def scan_readings(
    spark: SparkSession,
    path: str | None,
    key: str = "detector_id",
    time: str = "starttime",
    value: str = "count",
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
    **options,
) -> DataFrame:
    """Reads a readings source and projects it to (detector_id, starttime, count).

    The source's own schema (such as the Parquet footer) is checked against the target types before any
    row is read; a missing column, or one whose type would not convert without loss, raises
    SourceSchemaError. Text formats have no types of their own, so ``schema`` declares them. CSV is read by
    ``read_csv_strictly``, with or without a ``header``: columns go by name, and a line that doesn't fit
    fails the read. A source without a path, such as a database read by JDBC, takes None. Only the three columns
    are read.
    """
    if fmt == "csv" and schema is not None:
        declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return project_readings(read_csv_strictly(spark, path, declared, **{"header": False, **options}), key, time, value)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return project_readings(reader.options(**options).load(path), key, time, value)
