"""Per-series statistics: percentiles, quartile fences, histograms and frequency tables.

Every statistic is computed from a (key, value, n) histogram, which Spark builds with map-side
partial aggregation. Its size follows the number of distinct values of a series, never its row
count, so a series holding a third of all rows still ends as one small group per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikesift.functions.columns import half_even_int, micros_between
from spikesift.operators.series import PREV_TIME, abs_diff, key_text, lag_series, point_changes
from spikesift.spec import TRAFFIC, SeriesSpec


def histogram(df: DataFrame, key: list[str], value: str, n: str = "n") -> DataFrame:
    """(key, value, n): how many rows carry each non-NULL value."""
    return df.where(F.col(value).isNotNull()).groupBy(*key, value).agg(F.count(F.lit(1)).alias(n))


def series_histogram(df: DataFrame, key: list[str], value: str, n: str = "n", counted: Column | None = None) -> DataFrame:
    """(key, value, n) where every series with a row appears: values not counted (NULL, or where
    ``counted`` is false) weigh 0. Percentiles taken from it give each series a row, NULL when it
    has no counted value, so no separate pass over the rows is needed for the list of series."""
    c = F.col(value) if counted is None else F.when(counted, F.col(value))
    return df.groupBy(*key, value).agg(F.count(c).alias(n))


def interpolated_percentiles(hist: DataFrame, key: list[str], value: str, ps: list[float], n: str = "n") -> DataFrame:
    """Linearly interpolated percentiles at position (n-1)p of the sorted values, from a histogram.

    Returns key columns plus ``_pct`` (an array aligned with ``ps``, as doubles).
    """
    return hist.groupBy(*key).agg(F.percentile(F.col(value), list(ps), F.col(n)).alias("_pct"))


def rounded_quartile_fences(hist: DataFrame, key: list[str], value: str, k: float, n: str = "n") -> DataFrame:
    """(key, q1 INT, q3 INT, lower, upper): Tukey fences from quartiles rounded half to even."""
    q = interpolated_percentiles(hist, key, value, [0.25, 0.75], n)
    q1, q3 = half_even_int(F.col("_pct")[0]), half_even_int(F.col("_pct")[1])
    out = q.select(*key, q1.alias("q1"), q3.alias("q3"))
    iqr = (F.col("q3") - F.col("q1")).cast("double")
    return out.withColumns({"lower": F.col("q1") - k * iqr, "upper": F.col("q3") + k * iqr})


def nearest_rank_from_histogram(hist: DataFrame, key: list[str], value: str, pcts: list[int], n: str = "n") -> DataFrame:
    """Nearest-rank percentiles: the observed value at 1-based rank floor(N*pct/100 + 0.5); NULL at rank 0.

    Works on the histogram: a running count per key finds the value whose rank span covers the
    wanted rank. Returns key columns plus one column ``q<pct>`` per percentile.
    """
    w = Window.partitionBy(*key).orderBy(value)
    cum = hist.withColumns(
        {
            "_hi": F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_tot": F.sum(n).over(Window.partitionBy(*key)),
        }
    ).withColumn("_lo", F.col("_hi") - F.col(n))
    aggs = []
    for p in pcts:
        rank = F.floor(F.col("_tot") * F.lit(p) / F.lit(100.0) + F.lit(0.5))
        hit = (rank >= 1) & (F.col("_lo") < rank) & (rank <= F.col("_hi"))
        aggs.append(F.max(F.when(hit, F.col(value))).alias(f"q{p}"))
    return cum.groupBy(*key).agg(*aggs)


def fences_from(q1, q3, k: float, lower: str = "lower", upper: str = "upper") -> dict:
    iqr = (q3 - q1).cast("double")
    return {lower: q1 - k * iqr, upper: q3 + k * iqr}


# ---------------------------------------------------------------------------------------------
# Statistics of the readings table.


def detector_catalog(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Distinct series keys that have at least one row."""
    return readings.select(*spec.key).distinct()


def value_percentile(readings: DataFrame, ps=(0.25, 0.5, 0.75), spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key, p, value INT): interpolated percentiles of the raw values, rounded half to even."""
    key = list(spec.key)
    hist = series_histogram(readings, key, spec.value)
    pct = interpolated_percentiles(hist, key, spec.value, list(ps))
    return _percentile_rows(None, pct, key, ps)


def abs_diff_percentile(readings: DataFrame, ps=(0.25, 0.75), spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key, p, value INT): interpolated percentiles of the absolute changes, rounded half to even."""
    key = list(spec.key)
    hist = histogram(abs_diff(readings, spec), key, "d")
    pct = interpolated_percentiles(hist, key, "d", list(ps))
    return _percentile_rows(detector_catalog(readings, spec), pct, key, ps)


def _percentile_rows(catalog: DataFrame | None, pct: DataFrame, key: list[str], ps) -> DataFrame:
    rows = pct if catalog is None else catalog.join(pct, key, "left")
    arr = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col("_pct")[i].alias("v")) for i, p in enumerate(ps)])
    out = rows.select(*key, F.explode(arr).alias("_e"))
    return out.select(*key, F.col("_e.p").alias("p"), half_even_int(F.col("_e.v")).alias("value"))


def value_fences(readings: DataFrame, k: float = 1.5, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key, q1, q3, lower, upper) on the raw values; all NULL for a series without values."""
    key = list(spec.key)
    return rounded_quartile_fences(series_histogram(readings, key, spec.value), key, spec.value, k)


def abs_diff_frequency(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key, d, n): occurrences of each absolute change over a series' whole history."""
    return histogram(abs_diff(readings, spec), list(spec.key), "d")


def abs_diff_fences(readings: DataFrame, k: float = 1.5, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key, q1, q3, lower, upper) on absolute changes; all NULL for a series without a change."""
    key = list(spec.key)
    f = rounded_quartile_fences(abs_diff_frequency(readings, spec), key, "d", k)
    return detector_catalog(readings, spec).join(f, key, "left")


def diff_histogram(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key, d, n) with the NULL change as its own group, whose n is always 0."""
    d = abs_diff(readings, spec)
    return d.groupBy(*spec.key, "d").agg(F.count("d").alias("n"))


def gap_profile(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key, elapsed_us, n_rows): distinct sampling gaps per series, the first row's NULL included."""
    lg = lag_series(readings, spec, depth=1, prev_time=True)
    e = lg.rows.select(*spec.key, micros_between(PREV_TIME, spec.time).alias("elapsed_us"))
    out = e.groupBy(*spec.key, "elapsed_us").agg(F.count(F.lit(1)).alias("n_rows"))
    return out.orderBy(*[F.col(k).asc() for k in spec.key], F.col("elapsed_us").asc_nulls_last())


def detector_cadence(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key, usual_gap_us, n_intervals, n_off_cadence, off_share) per series.

    The usual gap is the most common positive time between consecutive readings (the shorter on a
    tie; NULL when a series has none); intervals that differ from it, outages and repeated start
    times included, are off cadence. A
    gap limit for the cascade's potential label is best set a little above the usual gap of a
    detector. Built from the histogram of gaps, so no task holds more than one series' distinct gaps.
    """
    key = list(spec.key)
    lg = lag_series(readings, spec, depth=1, prev_time=True)
    gaps = lg.rows.select(*key, micros_between(PREV_TIME, spec.time).alias("gap_us"))
    hist = histogram(gaps, key, "gap_us")
    best = F.max(F.when(F.col("gap_us") > 0, F.struct(F.col("n"), (-F.col("gap_us")).alias("neg_gap"))))
    per = hist.groupBy(*key).agg(best.alias("_best"), F.sum("n").alias("n_intervals"))
    n_off = F.col("n_intervals") - F.coalesce(F.col("_best.n"), F.lit(0))
    return per.select(
        *key,
        (-F.col("_best.neg_gap")).alias("usual_gap_us"),
        "n_intervals",
        n_off.alias("n_off_cadence"),
        (n_off / F.col("n_intervals")).alias("off_share"),
    )


# ---------------------------------------------------------------------------------------------
# Statistics of the point form (signed changes).


def signed_diff_frequency(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key text, diff, n): how many points of the point form carry each signed change."""
    rows = point_changes(readings, spec).rows
    return key_text(histogram(rows, list(spec.key), "diff"), spec)


def distinct_diffs(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key text, diff): the distinct signed changes of each series of the point form."""
    return signed_diff_frequency(readings, spec).select(*spec.key, "diff")


def rank_percentile(readings: DataFrame, pcts=(25, 75), spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key text, pct, value): nearest-rank quartiles of the signed changes, NULL at rank 0."""
    key = list(spec.key)
    lg = point_changes(readings, spec)
    q = nearest_rank_from_histogram(series_histogram(lg.rows, key, "diff"), key, "diff", list(pcts))
    rows = key_text(q, spec)
    arr = F.array(*[F.struct(F.lit(p).alias("pct"), F.col(f"q{p}").alias("value")) for p in pcts])
    return rows.select(*key, F.explode(arr).alias("_e")).select(*key, "_e.pct", "_e.value")


def nearest_rank_fences(changes: DataFrame, key: list[str], k: float = 1.5, non_negative: bool = False) -> DataFrame:
    """(key, q1, q3, lower_threshold, upper_threshold) from nearest-rank quartiles of ``diff``.

    ``changes`` holds every point with ``diff`` (NULL on a series' first point). Every series of the
    point form gets a row; thresholds are NULL when a quartile is. With ``non_negative``, falls
    weigh nothing.
    """
    counted = (F.col("diff") >= 0) if non_negative else None
    return histogram_fences(series_histogram(changes, key, "diff", counted=counted), key, k)


def histogram_fences(hist: DataFrame, key: list[str], k: float = 1.5, value: str = "diff") -> DataFrame:
    """(key, q1, q3, lower_threshold, upper_threshold) from nearest-rank quartiles of a histogram;
    every series of the histogram appears, with NULL quartiles where it has no weight."""
    q = nearest_rank_from_histogram(hist, key, value, [25, 75])
    out = q.select(*key, F.col("q25").alias("q1"), F.col("q75").alias("q3"))
    return out.withColumns(fences_from(F.col("q1"), F.col("q3"), k, "lower_threshold", "upper_threshold"))


def signed_diff_fences(readings: DataFrame, k: float = 1.5, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key text, lower_threshold, upper_threshold): nearest-rank fences on signed changes."""
    f = nearest_rank_fences(point_changes(readings, spec).rows, list(spec.key), k)
    return key_text(f, spec).select(*spec.key, "lower_threshold", "upper_threshold")


def non_negative_diff_fences(readings: DataFrame, k: float = 1.5, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """As signed_diff_fences, with falls discarded before the quartiles are taken."""
    f = nearest_rank_fences(point_changes(readings, spec).rows, list(spec.key), k, non_negative=True)
    return key_text(f, spec).select(*spec.key, "lower_threshold", "upper_threshold")


def rare_values(freq: DataFrame, key: list[str], value: str, max_frequency: int) -> DataFrame:
    """Values seen at most ``max_frequency`` times; a series with no such value keeps all of its values."""
    least = F.min("n").over(Window.partitionBy(*key))
    out = freq.withColumn("_least", least)
    return out.where((F.col("n") <= max_frequency) | (F.col("_least") > max_frequency)).drop("_least")


def rare_signed_values(readings: DataFrame, max_frequency: int = 1000, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key text, diff, n): the signed changes the signed-change detector treats as rare."""
    freq = histogram(point_changes(readings, spec).rows, list(spec.key), "diff")
    return key_text(rare_values(freq, list(spec.key), "diff", max_frequency), spec)


# ---------------------------------------------------------------------------------------------
# Approximate statistics, for histories too large even for a histogram per series.


def approx_quartile_fences(values: DataFrame, key: list[str], value: str, k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """(key, q1, q3, lower, upper) from Greenwald-Khanna quartiles (``percentile_approx``).

    The sketch merges map-side, so memory per series is bounded by ``accuracy``; the rank error is
    at most 1/accuracy of the series' size.
    """
    q = values.where(F.col(value).isNotNull()).groupBy(*key).agg(
        F.percentile_approx(F.col(value), [0.25, 0.75], accuracy).alias("_q")
    )
    out = q.select(*key, F.col("_q")[0].cast("long").alias("q1"), F.col("_q")[1].cast("long").alias("q3"))
    return out.withColumns(fences_from(F.col("q1"), F.col("q3"), k))


def approx_distinct_diff_count(readings: DataFrame, rsd: float = 0.01, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(key, n_distinct): HyperLogLog++ estimate of the distinct absolute changes per series."""
    d = abs_diff(readings, spec).where(F.col("d").isNotNull())
    return d.groupBy(*spec.key).agg(F.approx_count_distinct("d", rsd).cast("double").alias("n_distinct"))
