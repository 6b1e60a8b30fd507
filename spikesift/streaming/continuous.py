"""Structured Streaming jobs that keep detector results current as readings and points arrive.

Every job reads its table as a file stream and handles each micro-batch in ``foreachBatch``:

* The batch is first logged as its own segment, ``log/batch-<id>``, written with mode overwrite.
  A micro-batch replayed after a failure has the same id and the same rows, so replay rewrites
  the segment rather than adding to it. The checkpoint holds the source offsets, so a restart
  resumes after the last committed batch and loses no row.
* Results are then brought up to date:
  - Latest-wins point ingest needs no state at all. The newest point per key is a maximum, so each
    batch writes its own deduplicated points and the store is read as the maximum over the segments.
  - Verdicts that depend on neighbours only, such as rises and gaps, are recomputed for the days that received
    readings. Log and result are in parts by day, and an index of each detector's last reading of every day
    stands for all days that are not read.
  - Verdicts that depend on a whole series, as the cascade's statistics do, are recomputed over the logged
    history. Log and result are then in parts by a hash of the detector.
  Only the parts that a batch changes are read and written. Each batch publishes a new version that points to
  older ones for all other parts, so readers never see a half-written version.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikesift.plans import detect, reports
from spikesift.sources import points as pts
from spikesift.sources.tables import ANOMALY_POINTS_SCHEMA, SENSOR_POINTS_SCHEMA, TRAFFIC_SCHEMA

# Parts of a stream's log and result. A stream keeps the number it started with.
PARTS = 64
PART = "part"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stored table read as a file stream with its declared schema, oldest files first.

    All files that have arrived since the last run make one micro-batch, so a backlog costs one recomputation of what it
    touches and not one per file. ``files_per_batch`` sets a limit, for results that follow a backlog file by file.

    The table is ``<folder>/<name>.parquet``: either one file, streamed from the folder with a
    file-name filter, or a folder of part files (one per import), streamed as it grows.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


class VersionedResult:
    """A result table kept as numbered versions; the current one is the newest with a marker."""

    MARKER = "_COMPLETE"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def version_path(self, n: int) -> str:
        return f"{self.root}/v{n:012d}"

    def current(self, below: int | None = None) -> int | None:
        """The newest complete version, or the newest one before version ``below``."""
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return None
        found = sorted((int(name[1:]) for st in fs.listStatus(p) if (name := st.getPath().getName()).startswith("v")), reverse=True)
        return next((n for n in found if (below is None or n < below) and _exists(self.spark, f"{self.version_path(n)}/{self.MARKER}")), None)

    def read(self, below: int | None = None) -> DataFrame:
        n = self.current(below)
        if n is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.version_path(n))

    def write(self, n: int, rows: DataFrame) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.version_path(n))
        _touch(self.spark, f"{self.version_path(n)}/{self.MARKER}")


def part_of(key: Column) -> Column:
    """The part that holds a detector; a number and its text are in the same one."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(PARTS)).cast("int")


def day_of(time: str) -> Column:
    """The day of a time as stored, counted from 1970-01-01."""
    return F.unix_date(F.to_date(time))


def _write_parts(rows: DataFrame, part: Column, path: str) -> list[int]:
    """Writes rows in parts, a busy part in several files; returns the parts that have rows."""
    dealt = rows.withColumn(PART, part).hint("rebalance", F.col(PART))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PART).parquet(path)
    fs, p = _fs(rows.sparkSession, path)
    return [int(name[len(PART) + 1 :]) for st in fs.listStatus(p) if (name := st.getPath().getName()).startswith(f"{PART}=")]


class PartedResult(VersionedResult):
    """A versioned result in parts, by a hash of the detector unless ``part`` says otherwise.

    A version holds the parts that its batch touched. Its marker names, for every part with rows, the
    version where they are, so a batch copies nothing.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: Column | None = None):
        super().__init__(spark, root, schema)
        self.part = part_of(F.col("detector_id")) if part is None else part

    def parts(self, below: int | None = None) -> dict[int, int]:
        """The version with the current rows of each part."""
        n = self.current(below)
        if n is None:
            return {}
        fs, p = _fs(self.spark, f"{self.version_path(n)}/{self.MARKER}")
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {int(part): version for part, version in json.loads(text).items()}

    def read(self, below: int | None = None, only: list[int] | None = None) -> DataFrame:
        """The current rows of all parts, or of the parts ``only``."""
        paths = [f"{self.version_path(v)}/{PART}={k}" for k, v in self.parts(below).items() if only is None or k in only]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, n: int, touched: list[int], rows: DataFrame) -> None:
        """Publishes version ``n``, with ``rows`` in place of all that the ``touched`` parts held."""
        held = {k: v for k, v in self.parts(below=n).items() if k not in touched}
        written = _write_parts(rows.select(*self.schema.fieldNames()), self.part, self.version_path(n))
        fs, p = _fs(self.spark, f"{self.version_path(n)}/{self.MARKER}")
        stream = fs.create(p, True)
        stream.write(bytearray(json.dumps(held | dict.fromkeys(written, n)), "utf-8"))
        stream.close()


class PartedLog:
    """Everything a stream received, a segment per micro-batch, in parts."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: Column):
        self.spark, self.root, self.schema, self.part = spark, root, schema, part

    def add(self, batch: DataFrame, batch_id: int) -> list[int]:
        """Logs a micro-batch, in place of an earlier attempt at it; returns the parts it touches."""
        return _write_parts(batch, self.part, f"{self.root}/batch-{batch_id:012d}")

    def history(self, parts: list[int]) -> DataFrame:
        """All rows so far of some parts."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch-*/{PART}={{{','.join(map(str, parts))}}}")


class RecomputeAffected:
    """foreachBatch handler: log the batch, recompute the touched parts, publish a new result version.

    A stream stopped after publishing replays the batch. It then starts again from the version before
    the batch's own, so the version being written is never the one being read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        input_schema: T.StructType,
        compute: Callable[[DataFrame], DataFrame],
        result_schema: T.StructType,
        key: str = "detector_id",
    ):
        root = root.rstrip("/")
        self.compute = compute
        self.log = PartedLog(spark, f"{root}/log", input_schema, part_of(F.col(key)))
        self.result = PartedResult(spark, f"{root}/result", result_schema, part_of(F.col(key)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.log.add(batch, batch_id)
        if touched:
            self.result.replace(batch_id, touched, self.compute(self.log.history(touched)))


class RecomputeNear:
    """foreachBatch handler for results in which a row depends on itself and the reading before it.

    ``time`` names the result's column with the time of the row. A batch changes the days that it has readings of and,
    where such a day's last reading may be new, the first row of the detector's next day with readings. Those
    days are recomputed; of all others only the index of last readings is read, one row per detector and day.
    """

    def __init__(self, spark: SparkSession, root: str, compute: Callable[[DataFrame], DataFrame], result_schema: T.StructType, time: str):
        root = root.rstrip("/")
        self.compute, self.time = compute, time
        self.log = PartedLog(spark, f"{root}/log", TRAFFIC_SCHEMA, day_of("starttime"))
        self.last = PartedResult(spark, f"{root}/last-readings", TRAFFIC_SCHEMA, day_of("starttime"))
        self.result = PartedResult(spark, f"{root}/result", result_schema, day_of(time))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("starttime").isNotNull() & F.col("detector_id").isNotNull())
        touched = self.log.add(batch, batch_id)
        if not touched:
            return
        latest = F.max(F.struct("starttime", "loaded_at", "count"))
        last = self.log.history(touched).groupBy("detector_id", day_of("starttime")).agg(latest.alias("_r"))
        self.last.replace(batch_id, touched, last.select("detector_id", "_r.*"))
        index = self.last.read(below=batch_id + 1).withColumn("_day", day_of("starttime"))

        new = batch.select("detector_id", day_of("starttime").alias("_day")).distinct().withColumn("_new", F.lit(True))
        after = F.lag("_new").over(Window.partitionBy("detector_id").orderBy("_day"))
        following = index.join(new, ["detector_id", "_day"], "left").withColumn("_after", after).where("_after").select("_day").distinct()
        days = sorted({*touched, *(r["_day"] for r in following.collect())})
        rows = self.log.history(days).unionByName(index.where(~F.col("_day").isin(days)).drop("_day"))
        self.result.replace(batch_id, days, self.compute(rows).where(day_of(self.time).isin(days)))


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Processes everything available now, batch by batch, then stops; restarts resume from ``checkpoint``."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _schema_of(spark: SparkSession, fn: Callable[[DataFrame], DataFrame], input_schema: T.StructType) -> T.StructType:
    return fn(spark.createDataFrame([], input_schema)).schema


def stream_recompute(spark: SparkSession, folder: str, work: str, compute: Callable[[DataFrame], DataFrame], files_per_batch: int | None = None) -> DataFrame:
    """Streams the traffic table of ``folder`` through ``compute`` (keyed by detector); returns the current result."""
    handler = RecomputeAffected(spark, work, TRAFFIC_SCHEMA, compute, _schema_of(spark, compute, TRAFFIC_SCHEMA))
    run_to_end(table_stream(spark, folder, "traffic", TRAFFIC_SCHEMA, files_per_batch), handler, f"{work}/checkpoint")
    return handler.result.read()


def stream_near(spark: SparkSession, folder: str, work: str, compute: Callable[[DataFrame], DataFrame], time: str, files_per_batch: int | None = None) -> DataFrame:
    """As ``stream_recompute``, for results in which a row depends on itself and the reading before it."""
    handler = RecomputeNear(spark, work, compute, _schema_of(spark, compute, TRAFFIC_SCHEMA), time)
    run_to_end(table_stream(spark, folder, "traffic", TRAFFIC_SCHEMA, files_per_batch), handler, f"{work}/checkpoint")
    return handler.result.read()


def stream_rise_detection(spark: SparkSession, folder: str, work: str, threshold: int = 5, files_per_batch: int | None = None) -> DataFrame:
    """Rise alerts kept right as readings arrive; a late reading corrects its own and its successor's."""
    return stream_near(spark, folder, work, lambda r: detect.detect_rise(r, threshold), "starttime", files_per_batch)


def stream_gap_alerts(spark: SparkSession, folder: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Outage alerts kept right as readings arrive; a late reading splits or closes an earlier outage."""
    return stream_near(spark, folder, work, reports.outage_intervals, "gap_end", files_per_batch)


def stream_cascade_detection(spark: SparkSession, folder: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Cascade findings kept current; a detector with new readings is recomputed over its whole history."""
    return stream_recompute(spark, folder, work, detect.detect_cascade, files_per_batch)


# ---------------------------------------------------------------------------------------------
# Collector points.

POINT_ROW = T.StructType(
    [
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("detector_id", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


class PointIngest:
    """foreachBatch handler: quarantine rejected points, store each batch's newest accepted points.

    The store is a set of batch segments; its current content is the newest point per
    (detector_id, time) over all segments, so no state is carried between batches. ``compact``
    folds the segments written so far into one version, laid out by detector and time, so reads
    stay fast as batches accumulate.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.compacted = VersionedResult(spark, f"{self.root}/compacted", POINT_ROW)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        accepted, quarantine = pts.flatten_points(batch)
        quarantine.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch-{batch_id:012d}")
        accepted.write.mode("overwrite").parquet(f"{self.root}/points/batch-{batch_id:012d}")

    def segments_after(self, upto: int | None) -> list[tuple[int, str]]:
        """(batch id, path) of the segments with a batch id above ``upto``, oldest first.

        A listing of one folder with an entry per micro-batch since the last compaction."""
        fs, p = _fs(self.spark, f"{self.root}/points")
        if not fs.exists(p):
            return []
        ids = sorted(int(st.getPath().getName()[6:]) for st in fs.listStatus(p) if st.getPath().getName().startswith("batch-"))
        return [(i, f"{self.root}/points/batch-{i:012d}") for i in ids if upto is None or i > upto]

    def current(self) -> DataFrame:
        """The newest point per (detector_id, time): the newest compaction plus the segments after it."""
        upto = self.compacted.current()
        later = [path for _, path in self.segments_after(upto)]
        parts = [] if upto is None else [self.compacted.read()]
        if later:
            parts.append(self.spark.read.schema(POINT_ROW).parquet(*later))
        if not parts:
            return self.spark.createDataFrame([], POINT_ROW)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return pts.latest_points(rows)

    def compact(self) -> DataFrame:
        """Folds every segment written so far into a new compacted version; returns the store.

        The version is numbered by the last batch it holds and is published by its marker only
        after it is fully written; segments are never removed, later ones are simply read on top.
        A compaction that fails or is repeated leaves the store's content unchanged.
        """
        later = self.segments_after(self.compacted.current())
        if not later:
            return self.current()
        rows = self.current()
        laid_out = rows.repartitionByRange("detector_id", "time").sortWithinPartitions("detector_id", "time")
        self.compacted.write(later[-1][0], laid_out)
        return self.current()

    def quarantine(self) -> DataFrame:
        if not _exists(self.spark, f"{self.root}/quarantine"):
            schema = T.StructType(SENSOR_POINTS_SCHEMA.fields + [T.StructField("reason", T.StringType())])
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/quarantine/batch-*")


def stream_point_ingest(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Ingests collector points as they arrive; returns the point store's current content."""
    handler = PointIngest(spark, work)
    run_to_end(table_stream(spark, folder, "sensor_points", SENSOR_POINTS_SCHEMA), handler, f"{work}/checkpoint")
    return handler.current()


def compact_point_store(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Ingests the collector points that arrived, then folds the store's batch segments into one
    compacted version; returns the store, whose content compaction never changes."""
    handler = PointIngest(spark, work)
    run_to_end(table_stream(spark, folder, "sensor_points", SENSOR_POINTS_SCHEMA), handler, f"{work}/checkpoint")
    return handler.compact()


class SignedUpsert:
    """foreachBatch handler: recompute signed-change findings of the touched parts, upsert them as a new version."""

    def __init__(self, spark: SparkSession, root: str, stored: DataFrame):
        root = root.rstrip("/")
        self.log = PartedLog(spark, f"{root}/log", SENSOR_POINTS_SCHEMA, part_of(F.col("tags").getItem("detector_id")))
        self.result = PartedResult(spark, f"{root}/anomaly_points", ANOMALY_POINTS_SCHEMA)
        if self.result.current() is None:
            self.result.replace(0, [], stored)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.log.add(batch, batch_id)
        if touched:
            fresh = detect.detect_signed_points(self.log.history(touched))
            stored = self.result.read(below=batch_id + 1, only=touched)
            self.result.replace(batch_id + 1, touched, pts.upsert_points(stored, fresh))


def stream_signed_detection_upsert(spark: SparkSession, folder: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Signed-change detection on arriving points, upserted batch by batch into the anomaly points."""
    stored = spark.read.schema(ANOMALY_POINTS_SCHEMA).parquet(f"{folder.rstrip('/')}/anomaly_points.parquet")
    handler = SignedUpsert(spark, work, stored)
    run_to_end(table_stream(spark, folder, "sensor_points", SENSOR_POINTS_SCHEMA, files_per_batch), handler, f"{work}/checkpoint")
    return handler.result.read()
