"""Reports over readings and findings: alerts, funnels, sweeps, data quality and comparisons."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikesift.functions.columns import clock_hour, float32, interval_words, micros_between, text_or_empty, time_text, trend_r2
from spikesift.operators.series import PREV_TIME, history_lagged, lag_series, latest_readings_of, point_changes
from spikesift.plans.detect import (
    MINUTE_US,
    cascade_from,
    cascade_stages,
    detect_cascade,
    detect_signed_changes,
    iqr_from,
    rise_from,
)
from spikesift.spec import TRAFFIC, SeriesSpec

# ---------------------------------------------------------------------------------------------
# Alert lines. Each finding becomes one readable line; NULLs print as empty text, never 'null'.


def cascade_alert_messages(findings: DataFrame) -> DataFrame:
    """(detector_id, starttime, style, message) per cascade finding; history oldest first."""
    potential = F.coalesce(F.col("potential"), F.lit(False))
    history = F.concat_ws(", ", text_or_empty("p3"), text_or_empty("p2"), text_or_empty("p1"))
    confirmed = F.concat(
        F.lit("Anomaly at detector "), F.col("detector_id").cast("string"), F.lit(" at "), time_text("starttime"),
        F.lit(": change of "), F.col("diff").cast("string"), F.lit(" from the previous reading; history ("),
        history, F.lit(")"),
    )
    maybe = F.concat(
        F.lit("Potential anomaly at detector "), F.col("detector_id").cast("string"), F.lit(" at "),
        time_text("starttime"), F.lit(" after a gap of "), interval_words("gap_us"), F.lit(" ("),
        text_or_empty("gap_us"), F.lit(" us, "), text_or_empty(F.col("gap_us") / F.lit(1_000_000.0)),
        F.lit(" s): change of "), F.col("diff").cast("string"),
        F.lit(" from the previous reading; history ("), history, F.lit(")"),
    )
    return findings.select(
        "detector_id",
        "starttime",
        F.when(potential, "potential").otherwise("confirmed").alias("style"),
        F.when(potential, maybe).otherwise(confirmed).alias("message"),
    )


def iqr_alert_messages(findings: DataFrame) -> DataFrame:
    """(detector_id, starttime, style, message) per two-sided quartile finding."""
    pos = F.col("kind") == "POSITIVE"
    msg = F.concat(
        F.lit("Detector "), F.col("detector_id").cast("string"), F.lit(" at "), time_text("starttime"),
        F.lit(": "), F.col("kind"), F.lit(" outlier, change of "), F.col("diff").cast("string"),
        F.when(pos, F.lit(", unusually large")).otherwise(F.lit(", unusually small")),
    )
    return findings.select(
        "detector_id",
        "starttime",
        F.when(pos, "positive").otherwise("negative").alias("style"),
        msg.alias("message"),
    )


def rise_alert_messages(keyed: DataFrame, unkeyed: DataFrame) -> DataFrame:
    """Alert lines for keyed rises (style 'keyed rise') and rises of the unkeyed series ('unkeyed rise')."""
    k = keyed.select(
        F.col("detector_id").cast("long").alias("detector_id"),
        "starttime",
        F.lit("keyed rise").alias("style"),
        F.concat(
            F.lit("Rise at detector "), F.col("detector_id").cast("string"), F.lit(" at "), time_text("starttime"),
            F.lit(": up by "), F.col("diff").cast("string"),
        ).alias("message"),
    )
    u = unkeyed.select(
        F.lit(None).cast("long").alias("detector_id"),
        "starttime",
        F.lit("unkeyed rise").alias("style"),
        F.concat(F.lit("Rise at "), time_text("starttime"), F.lit(": up by "), F.col("diff").cast("string")).alias("message"),
    )
    return k.unionByName(u)


# ---------------------------------------------------------------------------------------------
# The cascade explained and tuned.


def cascade_funnel(
    readings: DataFrame,
    k: float = 1.5,
    max_frequency: int = 100,
    r2_threshold: float = 0.9,
    max_gap_us: int = 3 * MINUTE_US,
    spec: SeriesSpec = TRAFFIC,
) -> DataFrame:
    """Per series: rows, changes, fences and how many rows survive each stage of the cascade."""
    key = list(spec.key)
    st = cascade_stages(readings, spec, k)
    sizes = st.freq.groupBy(*key).agg(F.sum("n").alias("n_changes"))
    n_rows = readings.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    rare = st.above.join(st.freq.select(*key, "d", "n"), [*key, "d"])
    r2_ok = trend_r2("p1", "p2", "p3") < F.lit(float32(r2_threshold))
    is_rare = F.col("n") < max_frequency
    stages = rare.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_above"),
        F.count(F.when(is_rare, 1)).alias("n_rare"),
        F.count(F.when(is_rare & r2_ok, 1)).alias("n_reported"),
        F.count(F.when(is_rare & r2_ok & (F.col("elapsed_us") >= max_gap_us), 1)).alias("n_potential"),
    )
    out = (
        n_rows.join(sizes, key, "left")
        .join(st.fences.select(*key, "q1", "q3", "upper"), key, "left")
        .join(stages, key, "left")
    )
    zero = {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in ("n_changes", "n_above", "n_rare", "n_reported", "n_potential")}
    return out.withColumns(zero).select(
        *key, "n_rows", "n_changes", "q1", "q3", "upper", "n_above", "n_rare", "n_reported", "n_potential"
    )


SWEEP_GRID = {
    "k": (0.25, 1.5, 3.0),
    "max_frequency": (5, 100),
    "r2_threshold": (0.5, 0.9),
    "max_gap_s": (180, 1800),
}


def cascade_parameter_sweep(readings: DataFrame, grid: dict = SWEEP_GRID, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Cascade result sizes for every combination of the grid, from one pass over the candidates.

    Candidates are the rows above the loosest fence (smallest k); each combination is one pair of
    conditional counts in a single aggregation, and the result is unpivoted to one row per setting.
    """
    key = list(spec.key)
    k_min = min(grid["k"])
    st = cascade_stages(readings, spec, k_min)
    cand = st.above.join(st.freq, [*key, "d"]).withColumn("r2", trend_r2("p1", "p2", "p3"))
    iqr = (F.col("q3") - F.col("q1")).cast("double")
    combos = list(itertools.product(grid["k"], grid["max_frequency"], grid["r2_threshold"], grid["max_gap_s"]))
    aggs = []
    for i, (k, mf, r2t, gap) in enumerate(combos):
        hit = (F.col("d") > F.col("q3") + F.lit(float(k)) * iqr) & (F.col("n") < mf) & (F.col("r2") < F.lit(float32(r2t)))
        aggs.append(F.count(F.when(hit, 1)).alias(f"r{i}"))
        aggs.append(F.count(F.when(hit & (F.col("elapsed_us") >= gap * 1_000_000), 1)).alias(f"p{i}"))
    counts = cand.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(k)).alias("k"),
                F.lit(mf).alias("max_frequency"),
                F.lit(float32(r2t)).alias("r2_threshold"),
                F.lit(gap).alias("max_gap_s"),
                F.col(f"r{i}").alias("n_reported"),
                F.col(f"p{i}").alias("n_potential"),
            )
            for i, (k, mf, r2t, gap) in enumerate(combos)
        ]
    )
    return counts.select(F.explode(rows).alias("_s")).select("_s.*")


def daily_anomaly_counts(findings: DataFrame) -> DataFrame:
    """Per detector and calendar day of the start time: confirmed and potential findings, largest change."""
    return findings.groupBy("detector_id", F.to_date("starttime").alias("day")).agg(
        F.count(F.when(F.col("potential").isNull(), 1)).alias("n_confirmed"),
        F.count(F.when(F.col("potential"), 1)).alias("n_potential"),
        F.max("diff").alias("max_diff"),
    )


def top_anomalous_detectors(findings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` detectors with the most findings, most first, ties to the smaller id (a top-k report)."""
    per = findings.groupBy("detector_id").agg(F.count(F.lit(1)).alias("n_reported"))
    top = per.orderBy(F.col("n_reported").desc(), F.col("detector_id").asc()).limit(n)
    w = Window.orderBy(F.col("n_reported").desc(), F.col("detector_id").asc())
    # The window runs over at most n rows, after the limit.
    return top.select(F.row_number().over(w).alias("position"), "detector_id", "n_reported")


def detector_agreement(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Per detector: findings of each detector and how many cascade findings the signed one confirms."""
    key = list(spec.key)
    # The rise, quartile and cascade detectors share one lag of the readings (one shuffle); the
    # signed detector works on the point form, which needs its own.
    lg = history_lagged(readings, spec)
    rise = rise_from(lg.rows, 5, spec).groupBy(*key).agg(F.count(F.lit(1)).alias("n_rise"))
    iqr = iqr_from(lg).groupBy(*key).agg(
        F.count(F.when(F.col("kind") == "POSITIVE", 1)).alias("n_iqr_positive"),
        F.count(F.when(F.col("kind") == "NEGATIVE", 1)).alias("n_iqr_negative"),
    )
    cascade = cascade_from(lg)
    signed = detect_signed_changes(point_changes(readings, spec)).select(*key, F.col("time").alias("starttime"))
    n_cascade = cascade.groupBy(*key).agg(F.count(F.lit(1)).alias("n_cascade"))
    n_signed = signed.groupBy(*key).agg(F.count(F.lit(1)).alias("n_signed"))
    both = cascade.join(signed.distinct(), [*key, "starttime"], "left_semi").groupBy(*key).agg(F.count(F.lit(1)).alias("n_both"))
    out = readings.select(*key).distinct()
    for t in (rise, iqr, n_cascade, n_signed, both):
        out = out.join(t, key, "left")
    cols = ["n_rise", "n_iqr_positive", "n_iqr_negative", "n_cascade", "n_signed", "n_both"]
    return out.select(*key, *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in cols])


# ---------------------------------------------------------------------------------------------
# Data quality of the readings.


def outage_intervals(readings: DataFrame, max_gap_us: int = 3 * MINUTE_US, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Each pair of consecutive rows of a series at least ``max_gap_us`` apart: start, end and length."""
    lg = lag_series(readings, spec, depth=1, prev_time=True)
    rows = lg.rows.select(*spec.key, F.col(PREV_TIME).alias("gap_start"), F.col(spec.time).alias("gap_end"))
    rows = rows.withColumn("gap_us", micros_between("gap_start", "gap_end"))
    return rows.where(F.col("gap_us") >= max_gap_us)


def readings_quality_report(readings: DataFrame, max_gap_us: int = 3 * MINUTE_US, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Per detector: missing, invalid and repeated values, outages, and the time and import spans.

    A repeated row is one whose start time another row of its detector already has. Rows of a
    series are in time order after the lag, so repeats are rows whose previous row has the same
    time; the one shuffle of the lag counts them together with the outages. Rows without a detector
    never enter a series, and their distinct times come from a grouping of those rows alone.
    """
    key = list(spec.key)
    v = F.col(spec.value)
    t = F.col(spec.time)
    base = readings.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.count(F.when(v < 0, 1)).alias("n_negative"),
        F.count(F.when(v == 32767, 1)).alias("n_saturated"),
        F.count(t).alias("_timed"),
        F.min(spec.time).alias("first_time"),
        F.max(spec.time).alias("last_time"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    lg = lag_series(readings, spec, depth=1, prev_time=True)
    gap = micros_between(PREV_TIME, spec.time)
    per_series = lg.rows.groupBy(*key).agg(
        F.count(F.when(gap >= max_gap_us, 1)).alias("n_gaps"),
        F.count(F.when(gap == 0, 1)).alias("_same"),
    )
    keyless = F.lit(False)
    for k in key:
        keyless = keyless | F.col(k).isNull()
    loose = readings.where(keyless).groupBy(*key, spec.time).agg(F.count(F.lit(1)).alias("_c"))
    loose_times = loose.groupBy(*key).agg(F.count(F.lit(1)).alias("_loose_times"))
    out = base.join(per_series, key, "left").join(loose_times, key, "left")
    # Distinct times of a series: timed rows less repeats, plus one for the NULL time if present.
    series_times = F.col("_timed") - F.coalesce(F.col("_same"), F.lit(0)) + F.when(F.col("_timed") < F.col("n_rows"), 1).otherwise(0)
    distinct_times = F.coalesce(F.col("_loose_times"), series_times)
    return out.select(
        *key, "n_rows", "n_null", "n_negative", "n_saturated",
        (F.col("n_rows") - distinct_times).alias("n_repeated"),
        F.coalesce(F.col("n_gaps"), F.lit(0).cast("long")).alias("n_gaps"),
        "first_time", "last_time", "first_loaded", "last_loaded",
    )


def duplicate_readings(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(detector, start time) pairs held by more than one row, with how their copies differ."""
    key = [*spec.key, spec.time]
    distinct_rows = readings.groupBy(*key, spec.value, "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    per = distinct_rows.groupBy(*key).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min(spec.value).alias("min_count"),
        F.max(spec.value).alias("max_count"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return per.where(F.col("n_rows") > 1)


def dedupe_readings(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """One row per (detector, start time): the latest import, then the larger count (NULL lowest)."""
    key = [*spec.key, spec.time]
    out = readings.groupBy(*key).agg(
        F.max(F.struct("loaded_at", spec.value)).alias("_b"), F.count(F.lit(1)).alias("n_rows")
    )
    return out.select(*key, F.col("_b")[spec.value].alias(spec.value), F.col("_b.loaded_at").alias("loaded_at"), "n_rows")


# ---------------------------------------------------------------------------------------------
# Stored findings against fresh ones.


def anomaly_report(stored: DataFrame, below_id=101) -> DataFrame:
    """Stored findings with checked_detector_id < below_id (all when None), ordered by id, time, insert."""
    rows = stored if below_id is None else stored.where(F.col("checked_detector_id") < F.lit(below_id))
    return rows.orderBy("checked_detector_id", "measurement_start_time", "insert_dt")


def stored_vs_fresh_anomalies(readings: DataFrame, stored: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Distinct (detector, start time) pairs of stored and fresh findings, with which side holds each."""
    fresh = detect_cascade(readings, spec=spec).groupBy("detector_id", "starttime").agg(F.max("diff").alias("fresh_diff"))
    old = stored.groupBy(
        F.col("checked_detector_id").alias("detector_id"), F.col("measurement_start_time").alias("starttime")
    ).agg(F.max("traffic_difference").cast("long").alias("stored_diff"))
    both_ids = readings.select("detector_id").distinct().join(
        stored.select(F.col("checked_detector_id").alias("detector_id")).distinct(), "detector_id"
    )
    old = old.join(both_ids, "detector_id", "left_semi")
    fresh = fresh.join(both_ids, "detector_id", "left_semi")
    j = old.join(fresh, ["detector_id", "starttime"], "full")
    status = (
        F.when(F.col("stored_diff").isNotNull() & F.col("fresh_diff").isNotNull(), "both")
        .when(F.col("stored_diff").isNotNull(), "stored_only")
        .otherwise("fresh_only")
    )
    return j.select("detector_id", "starttime", status.alias("status"), "stored_diff", "fresh_diff")


def duration_summary(ledger: DataFrame, below_id=101) -> DataFrame:
    """One row: per-detector durations below an id (count, timed, sum, mean) and whole-run totals."""
    sel = F.col("checked_detector_id") < F.lit(below_id)
    dur = F.col("duration_in_seconds").cast("double")
    s = ledger.agg(
        F.count(F.when(sel, 1)).alias("detector_rows"),
        F.count(F.when(sel & dur.isNotNull(), 1)).alias("timed_rows"),
        F.sum(F.when(sel, dur)).alias("detector_seconds"),
        F.count(F.when(F.col("is_total_duration"), 1)).alias("total_rows"),
        F.sum(F.when(F.col("is_total_duration"), dur)).alias("total_seconds"),
    )
    return s.select(
        "detector_rows", "timed_rows", "detector_seconds",
        F.try_divide(F.col("detector_seconds"), F.col("timed_rows")).alias("mean_seconds"),
        "total_rows", "total_seconds",
    )


def ledger_detector_status(ledger: DataFrame, readings: DataFrame) -> DataFrame:
    """Per booked detector: runs, first and last run, last duration, and whether newer readings exist."""
    booked = ledger.where(F.col("checked_detector_id").isNotNull())
    per = booked.groupBy(F.col("checked_detector_id").alias("detector_id")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min("insert_dt").alias("first_run"),
        F.max("insert_dt").alias("last_run"),
        F.max(F.struct("insert_dt", "duration_in_seconds")).alias("_last"),
    )
    # The duration on the latest run's rows, the largest if several: the struct max orders by
    # insert_dt, then duration, with NULL below any number.
    per = per.select("detector_id", "n_runs", "first_run", "last_run", F.col("_last.duration_in_seconds").alias("last_duration"))
    latest_import = readings.groupBy("detector_id").agg(F.max("loaded_at").alias("_last_loaded"))
    j = per.join(latest_import, "detector_id", "left")
    return j.select(
        "detector_id", "n_runs", "first_run", "last_run", "last_duration",
        F.col("_last_loaded").isNotNull().alias("has_readings"),
        F.coalesce(F.col("_last_loaded") > F.col("last_run"), F.lit(False)).alias("stale"),
    )


# ---------------------------------------------------------------------------------------------
# Findings in context.


def anomaly_episodes(readings: DataFrame, apart_us: int = 3 * MINUTE_US, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Findings that follow each other within ``apart_us``, merged: a spike gives one on its way up and one down."""
    key = list(spec.key)
    order = Window.partitionBy(*key).orderBy(spec.time)
    found = detect_cascade(readings, spec=spec).groupBy(*key, spec.time).agg(
        F.count(F.lit(1)).alias("_n"), F.max("diff").alias("_diff"), F.max("potential").alias("_potential")
    )
    gap = micros_between(F.lag(spec.time).over(order), F.col(spec.time))
    new = F.when(F.coalesce(gap < apart_us, F.lit(False)), 0).otherwise(1)
    marked = found.withColumn("_new", new).withColumn("_episode", F.sum("_new").over(order))
    out = marked.groupBy(*key, "_episode").agg(
        F.min(spec.time).alias("episode_start"), F.max(spec.time).alias("episode_end"),
        F.sum("_n").alias("n_findings"), F.max("_diff").alias("max_diff"), F.max("_potential").alias("potential"),
    )
    return out.drop("_episode")


def hourly_chart_series(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Per detector and clock hour: readings, vehicles, extreme counts and how many cascade findings there were."""
    hour = clock_hour(spec.time).alias("hour")
    valid = F.when((F.col(spec.value) >= 0) & (F.col(spec.value) != 32767), F.col(spec.value))
    lg = history_lagged(readings, spec)
    # Rows without a detector or start time belong to no series, but count in the chart.
    unplaced = F.col(spec.time).isNull()
    for k in spec.key:
        unplaced = unplaced | F.col(k).isNull()
    latest = latest_readings_of(lg)
    latest = latest.unionByName(dedupe_readings(readings.where(unplaced), spec).select(*latest.columns))
    traffic = latest.groupBy(*spec.key, hour).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum(valid).alias("vehicles"), F.min(valid).alias("min_count"), F.max(valid).alias("max_count")
    )
    found = cascade_from(lg).groupBy(*spec.key, hour).agg(F.count(F.lit(1)).alias("n_anomalies"))
    return traffic.join(found, [*spec.key, "hour"], "left").fillna(0, ["n_anomalies"])


def unusual_hours(readings: DataFrame, k: float = 1.5, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Hours whose mean count is far from what the series usually has then: (key, hour, kind, mean_count, q1, q3, n_others).

    An hour is compared with the same hours of the day, on working days or on weekends, by quartile fences.
    Repeated readings count once, and missing, negative and saturated counts not at all. ``n_others`` counts the
    other series that are off in the same way in that hour, as they are after a closure or a holiday.
    """
    key = list(spec.key)
    # All readings of an hour are in one partition from the start, which serves both groupings.
    placed = readings.withColumn("hour", clock_hour(spec.time)).repartition(*key, "hour")
    latest = placed.groupBy(*key, "hour", spec.time).agg(F.max(F.struct("loaded_at", spec.value))[spec.value].alias(spec.value))
    valid = latest.where((F.col(spec.value) >= 0) & (F.col(spec.value) != 32767))
    hours = valid.groupBy(*key, "hour").agg(F.avg(spec.value).alias("mean_count")).dropna(subset=[*key, "hour"])
    usual = Window.partitionBy(*key, F.hour("hour"), F.weekday("hour") >= 5)
    rows = hours.withColumn("_q", F.percentile("mean_count", [0.25, 0.75]).over(usual)).withColumns({"q1": F.col("_q")[0], "q3": F.col("_q")[1]})
    reach = F.lit(k) * (F.col("q3") - F.col("q1")) + F.lit(1e-9)
    kind = F.when(F.col("mean_count") > F.col("q3") + reach, "high").when(F.col("mean_count") < F.col("q1") - reach, "low")
    off = rows.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(*key, "hour", "kind", "mean_count", "q1", "q3")
    return off.withColumn("n_others", F.count(F.lit(1)).over(Window.partitionBy("hour", "kind")) - 1)
