"""Stretches in which a sensor kept reporting one count: stuck or dead loops, after which spikes go unseen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikesift.functions.columns import HOUR_US, micros_between
from spikesift.operators.series import BUCKET, in_buckets
from spikesift.plans.detect import MINUTE_US
from spikesift.spec import TRAFFIC, SeriesSpec


def stuck_counter_runs(readings: DataFrame, min_duration_us: int = HOUR_US, max_gap_us: int = 3 * MINUTE_US, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Runs of equal counts of ``min_duration_us`` or more: (key, run_start, run_end, count, n_readings).

    Of the readings that share a start time the latest import counts, then the larger one. A run ends at another
    count, a NULL, or ``max_gap_us`` without a reading. Runs are found within each time bucket, all in the one order that
    its readings are sorted in. Only long runs and those at a bucket's edge, two per bucket at most, leave it and are put
    together per series, so no task holds a series.
    """
    key, value, time = list(spec.key), spec.value, spec.time

    def same_run(earlier: str, count: str, later: str) -> Column:
        return F.coalesce((F.col(value) == F.col(count)) & (micros_between(earlier, later) < max_gap_us), F.lit(False))

    series = Window.partitionBy(*key, BUCKET).orderBy(*spec.order())
    rows = in_buckets(readings, spec).withColumn("_next", F.lead(time).over(series))
    rows = rows.where(F.col("_next").isNull() | (F.col("_next") != F.col(time))).drop("_next")
    rows = rows.withColumns(
        {"_n": F.row_number().over(series), "_before": F.lag(time).over(series), "_count_before": F.lag(value).over(series), "_after": F.lead(time).over(series), "_count_after": F.lead(value).over(series)}
    )
    rows = rows.withColumns({"_begins": ~same_run("_before", "_count_before", time), "_ends": ~same_run(time, "_count_after", "_after")})
    # Of each run its two ends are left, or the one reading that is both.
    rows = rows.where("_begins OR _ends").withColumns({"_begin": F.lag(time).over(series), "_begin_n": F.lag("_n").over(series)})
    runs = rows.where("_ends").select(
        *key,
        F.when(F.col("_begins"), F.col(time)).otherwise(F.col("_begin")).alias("run_start"),
        F.col(time).alias("run_end"),
        value,
        F.when(F.col("_begins"), F.col("_n")).otherwise(F.col("_begin_n")).alias("_first"),
        "_n",
        F.col("_after").isNull().alias("_last"),
    )
    long_enough = micros_between("run_start", "run_end") >= min_duration_us
    runs = runs.where((F.col("_first") == 1) | F.col("_last") | long_enough)

    # The first run of a bucket may go on from the last one of the bucket before.
    across = Window.partitionBy(*key).orderBy("run_start")
    runs = runs.withColumns({"_before": F.lag("run_end").over(across), "_count_before": F.lag(value).over(across)})
    goes_on = (F.col("_first") == 1) & same_run("_before", "_count_before", "run_start")
    runs = runs.withColumn("_run", F.sum(F.when(goes_on, 0).otherwise(1)).over(across))
    joined = runs.groupBy(*key, "_run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.first(value).alias(value), F.sum(F.col("_n") - F.col("_first") + 1).alias("n_readings")
    )
    return joined.where(F.col(value).isNotNull() & long_enough).select(*key, "run_start", "run_end", value, "n_readings")
