"""Resumable cascade runs over a result store: pending detectors, batches, refreshes and merges.

The ledger records which detectors a run covered. A batch is the lowest pending ids above the
ledger's highest booked id; its findings go to a store segment named after the batch, written before
the ledger rows, so a retry after a failure between the two writes replaces the segment instead of
adding duplicates. Every run is a set of Spark jobs over all detectors of the batch at once.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikesift.operators.series import numbered
from spikesift.plans.detect import detect_cascade
from spikesift.session import staged
from spikesift.sources.results import ANOMALIES, LEDGER, ResultStore, to_stored_anomalies, with_defaults, time_literal
from spikesift.sources.tables import DETECTED_ANOMALIES_SCHEMA

# A list of detector ids is broadcast up to this many entries (about 8 MB).
IDS_BROADCAST_ROWS = 1_000_000
# What makes two stored rows the same finding, whichever run stored them.
FINDING = ["checked_detector_id", "measurement_start_time", "traffic_difference"]


def ledger_watermark(ledger: DataFrame) -> F.Column:
    """The highest booked detector id as a scalar subquery; NULL when only total rows (or none) exist."""
    return ledger.where(F.col("checked_detector_id").isNotNull()).select(F.max("checked_detector_id")).scalar()


def pending_detectors(readings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct detector ids of the readings above the ledger's highest booked id.

    Total rows (NULL id) never count; with no booked id at all every detector is pending.
    """
    mark = ledger_watermark(ledger)
    ids = readings.select("detector_id").distinct()
    return ids.where(mark.isNull() | (F.col("detector_id") > mark))


def next_batch(pending: DataFrame, limit: int | None = 300) -> DataFrame:
    """(detector_id, position): the ``limit`` lowest pending ids, position 1 for the lowest; all when None."""
    if limit is None:
        out = numbered(pending, F.floor(F.col("detector_id") / 100_000), [F.col("detector_id").asc()], "position")
        return out.select("detector_id", F.col("position").cast("int").alias("position"))
    top = pending.orderBy("detector_id").limit(limit)
    # The window runs over at most `limit` rows, after the top-k.
    return top.select("detector_id", F.row_number().over(Window.orderBy("detector_id")).alias("position"))


@dataclass
class BatchResult:
    findings: DataFrame  # the appended anomaly rows, in stored form
    detectors: int
    first_id: int | None
    last_id: int | None
    insert_dt: object
    seconds: float
    path: str | None  # the segment with the batch's findings


def _empty_findings(spark) -> DataFrame:
    return spark.createDataFrame([], DETECTED_ANOMALIES_SCHEMA)


def run_batch(
    readings: DataFrame, store: ResultStore, limit: int | None = 300, fail_between_writes: bool = False, ids: DataFrame | None = None, **cascade
) -> BatchResult:
    """Runs the cascade on the next batch of pending detectors and books it in the store.

    Writes the batch's findings to an anomalies segment named after the highest id booked so far, which
    only a finished batch changes, so another attempt replaces its rows whatever ids have arrived since.
    Findings that a merge has stored meanwhile stay, but for those that the batch finds too. It then writes
    one ledger row per batch detector (NULL duration, also for detectors without findings) and one total
    row with the run's wall time, all with one insert time. With nothing pending, nothing is written.
    ``ids`` is a list of the readings' detectors, if there is one already. ``fail_between_writes`` stops
    the run after the first write, as an interrupted run would.
    """
    started = time.time()
    spark = readings.sparkSession
    ledger = store.ledger()
    batch = next_batch(pending_detectors(readings if ids is None else ids, ledger), limit)
    bounds = batch.agg(F.min("detector_id"), F.max("detector_id"), F.count(F.lit(1))).first()
    first_id, last_id, n = bounds[0], bounds[1], bounds[2]
    if not n:
        return BatchResult(_empty_findings(spark), 0, None, None, None, 0.0, None)
    insert_dt = store.run_time()
    # The batch is every readings id in [first_id, last_id]: the lowest pending ids above the
    # watermark leave no pending id between them. The range filter reaches the Parquet scan.
    chosen = readings.where(F.col("detector_id").between(first_id, last_id))
    findings = staged(to_stored_anomalies(detect_cascade(chosen, **cascade), insert_dt), "batch-findings")
    booked = ledger.agg(F.max("checked_detector_id")).first()[0]
    seg = "batch-start" if booked is None else f"batch-after-{booked}"
    if (store.current_version(ANOMALIES) or 1) > 1:
        stored, again = store.booked_anomalies(), findings.select(*FINDING)
        if not stored.join(again, FINDING, "left_semi").isEmpty():
            store.rewrite(ANOMALIES, stored.join(again, FINDING, "left_anti"))
    path = store.write_segment(ANOMALIES, seg, findings)
    if fail_between_writes:
        raise RuntimeError("run stopped between its two writes")
    seconds = time.time() - started
    per_detector = with_defaults(batch.select(F.col("detector_id").alias("checked_detector_id")), LEDGER, insert_dt)
    total = with_defaults(
        spark.range(1).select(
            F.lit(seconds).cast("float").alias("duration_in_seconds"), F.lit(True).alias("is_total_duration")
        ),
        LEDGER,
        insert_dt,
    )
    store.write_segment(LEDGER, seg, per_detector.unionByName(total))
    written = spark.read.schema(DETECTED_ANOMALIES_SCHEMA).parquet(path)
    return BatchResult(written, n, first_id, last_id, insert_dt, seconds, path)


def run_all_batches(readings: DataFrame, store: ResultStore, limit: int = 300, max_rounds: int | None = None, **cascade) -> DataFrame:
    """Runs batches one after another until no detector is pending; returns every appended row.

    Each round covers at most ``limit`` detectors, all above those of the round before. The pending ids
    are listed once, and each round reads only its own detectors' readings. The ledger
    is the only progress record, so a run stopped after any round continues from the next batch.
    """
    spark = readings.sparkSession
    ids = staged(pending_detectors(readings, store.ledger()), "pending-detectors")
    paths = []
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        r = run_batch(readings, store, limit, ids=ids, **cascade)
        if r.detectors == 0:
            break
        rounds += 1
        paths.append(r.path)
    if not paths:
        return _empty_findings(spark)
    return spark.read.schema(DETECTED_ANOMALIES_SCHEMA).parquet(*paths)


def stale_detectors(readings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Booked detectors with a reading imported after their latest ledger row."""
    last_run = (
        ledger.where(F.col("checked_detector_id").isNotNull() & ~F.col("is_total_duration"))
        .groupBy(F.col("checked_detector_id").alias("detector_id"))
        .agg(F.max("insert_dt").alias("_last_run"))
    )
    last_import = readings.groupBy("detector_id").agg(F.max("loaded_at").alias("_last_loaded"))
    return last_run.join(last_import, "detector_id").where(F.col("_last_loaded") > F.col("_last_run")).select("detector_id")


def refresh_changed_detectors(readings: DataFrame, store: ResultStore, **cascade) -> DataFrame:
    """Recomputes the cascade for stale detectors and replaces their stored findings.

    The anomalies table is rewritten as a new version: other detectors' rows unchanged, the stale
    detectors' rows replaced by their fresh findings. The ledger gains one row per stale detector and
    a total row. A second run right after finds nothing stale and changes nothing.
    """
    started = time.time()
    spark = readings.sparkSession
    stale = staged(stale_detectors(readings, store.ledger()), "stale-detectors")
    n = stale.count()
    if n == 0:
        return _empty_findings(spark)
    insert_dt = store.run_time()
    chosen = readings.join(F.broadcast(stale) if n <= IDS_BROADCAST_ROWS else stale, "detector_id", "left_semi")
    fresh = to_stored_anomalies(detect_cascade(chosen, **cascade), insert_dt)
    kept = store.booked_anomalies().join(
        stale.select(F.col("detector_id").alias("checked_detector_id")), "checked_detector_id", "left_anti"
    )
    path = store.rewrite(ANOMALIES, kept.unionByName(fresh))
    seconds = time.time() - started
    per_detector = with_defaults(stale.select(F.col("detector_id").alias("checked_detector_id")), LEDGER, insert_dt)
    total = with_defaults(
        spark.range(1).select(F.lit(seconds).cast("float").alias("duration_in_seconds"), F.lit(True).alias("is_total_duration")),
        LEDGER,
        insert_dt,
    )
    store.write_segment(LEDGER, f"refresh-{insert_dt:%Y%m%d%H%M%S%f}", per_detector.unionByName(total))
    return spark.read.schema(DETECTED_ANOMALIES_SCHEMA).parquet(path).where(F.col("insert_dt") == time_literal(insert_dt))


def merge_detected_anomalies(readings: DataFrame, store: ResultStore, **cascade) -> DataFrame:
    """Merges fresh findings of every detector in the readings into the store, as a new version.

    Detectors present in the readings get exactly their fresh rows (old rows removed even without
    fresh ones); detectors absent from the readings keep their stored rows. Returns the new version.
    """
    spark = readings.sparkSession
    insert_dt = store.run_time()
    fresh = to_stored_anomalies(detect_cascade(readings, **cascade), insert_dt)
    present = readings.select(F.col("detector_id").alias("checked_detector_id")).distinct()
    kept = store.booked_anomalies().join(present, "checked_detector_id", "left_anti")
    path = store.rewrite(ANOMALIES, kept.unionByName(fresh))
    return spark.read.schema(DETECTED_ANOMALIES_SCHEMA).parquet(path)


def append_detected_anomalies(readings: DataFrame, store: ResultStore, **cascade) -> DataFrame:
    """Appends fresh cascade findings to the stored table with one insert time; returns the whole table."""
    insert_dt = store.run_time()
    fresh = to_stored_anomalies(detect_cascade(readings, **cascade), insert_dt)
    store.write_segment(ANOMALIES, f"append-{insert_dt:%Y%m%d%H%M%S%f}", fresh)
    return store.anomalies()
