"""The detectors: fixed-threshold rises, two-sided quartile fences, the cascade and signed changes.

Each detector is one Spark plan over every series at once. The readings are shuffled a single
time, by (series key, time bucket), for the lags; statistics are per-series aggregates of
histograms, and they come back to the rows through the per-bucket table, which is partitioned the
same way as the lagged rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikesift.functions.columns import computed_here, float32, trend_r2, widened
from spikesift.operators.series import Lagged, history_lagged, key_text, lag_series, point_changes
from spikesift.operators.stats import (
    approx_quartile_fences,
    histogram,
    histogram_fences,
    rare_values,
    rounded_quartile_fences,
)
from spikesift.session import staged
from spikesift.spec import EXTRACT, POINTS, TRAFFIC, SeriesSpec

MINUTE_US = 60 * 1_000_000


# ---------------------------------------------------------------------------------------------
# Fixed threshold.


def detect_rise(readings: DataFrame, threshold: int = 5, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Rows whose value rose by strictly more than ``threshold`` since the previous row of the series.

    The change is widened to BIGINT before subtracting, so extreme values never overflow; a NULL
    value on either side gives no change, and the first row of a series has none.
    """
    return rise_from(lag_series(readings, spec, depth=1).rows, threshold, spec)


def rise_from(rows: DataFrame, threshold: int, spec: SeriesSpec) -> DataFrame:
    """The rises among lagged rows that carry p1."""
    diff = widened(spec.value) - widened("p1")
    return rows.select(*spec.key, spec.time, diff.alias("diff")).where(F.col("diff") > threshold)


def detect_rise_single(series: DataFrame, threshold: int = 5, spec: SeriesSpec = EXTRACT) -> DataFrame:
    """Rises of one unkeyed series, (starttime, diff); the series is lagged bucket by bucket."""
    return detect_rise(series, threshold, spec)


# ---------------------------------------------------------------------------------------------
# Absolute changes against quartile fences.


def abs_change_stats(readings: DataFrame, spec: SeriesSpec = TRAFFIC, k: float = 1.5, depth: int = 3):
    """The lagged rows with d, their frequency table and the per-series rounded-quartile fences."""
    return abs_change_stats_from(history_lagged(readings, spec, depth), k)


def abs_change_stats_from(lg: Lagged, k: float = 1.5):
    """As abs_change_stats, over rows already lagged by history_lagged."""
    key = list(lg.spec.key)
    freq = histogram(lg.rows, key, "d")
    fences = rounded_quartile_fences(freq, key, "d", k)
    return lg, freq, fences


def detect_iqr(readings: DataFrame, k: float = 1.5, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Two-sided quartile detector: (key, time, diff, kind).

    kind is POSITIVE when d > upper (an unusually large change, up or down) and NEGATIVE when
    d <= lower (an unusually small one). With Q1 = Q3 the fences coincide and every change is labelled.
    """
    return iqr_from(history_lagged(readings, spec, depth=1), k)


def iqr_from(lg: Lagged, k: float = 1.5) -> DataFrame:
    """The two-sided quartile detector over rows already lagged by history_lagged."""
    spec = lg.spec
    _, _, fences = abs_change_stats_from(lg, k)
    rows = lg.attach(fences.select(*spec.key, "lower", "upper"))
    kind = F.when(F.col("d") > F.col("upper"), "POSITIVE").when(F.col("d") <= F.col("lower"), "NEGATIVE")
    out = rows.select(*spec.key, spec.time, F.col("d").alias("diff"), kind.alias("kind"))
    return out.where(F.col("kind").isNotNull())


def upper_fence_exceedances(readings: DataFrame, k: float = 1.5, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Rows whose absolute change is above their series' upper fence, with q1, q3 and upper."""
    lg, _, fences = abs_change_stats(readings, spec, k)
    rows = lg.attach(fences.select(*spec.key, "q1", "q3", "upper")).where(F.col("d") > F.col("upper"))
    return rows.select(*spec.key, spec.time, "d", "q1", "q3", "upper")


def rare_exceedances(readings: DataFrame, k: float = 1.5, max_frequency: int = 100, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Above-fence rows whose change occurs fewer than ``max_frequency`` times in the series' history."""
    st = cascade_stages(readings, spec, k)
    rare = st.rare(max_frequency)
    return rare.select(*spec.key, spec.time, "d", "n", "upper")


@dataclass
class CascadeStages:
    """The cascade's intermediate tables, shared by the detector, its funnel and its sweep."""

    lagged: Lagged
    freq: DataFrame  # (key, d, n) over the whole history
    fences: DataFrame  # (key, q1, q3, lower, upper)
    above: DataFrame  # lagged rows with d > upper, with q1, q3, upper
    spec: SeriesSpec

    def rare(self, max_frequency: int) -> DataFrame:
        """Above-fence rows with n(d) < max_frequency. Both sides are small: rows above a fence and a histogram."""
        key = list(self.spec.key)
        return self.above.join(self.freq.where(F.col("n") < max_frequency), [*key, "d"])


def cascade_stages(readings: DataFrame, spec: SeriesSpec = TRAFFIC, k: float = 1.5) -> CascadeStages:
    return cascade_stages_from(history_lagged(readings, spec), k)


def cascade_stages_from(lg: Lagged, k: float = 1.5) -> CascadeStages:
    """The cascade's stages over rows already lagged by history_lagged (depth 3)."""
    spec = lg.spec
    _, freq, fences = abs_change_stats_from(lg, k)
    above = lg.attach(fences.select(*spec.key, "q1", "q3", "upper")).where(F.col("d") > F.col("upper"))
    return CascadeStages(lagged=lg, freq=freq, fences=fences, above=above, spec=spec)


def finish_cascade(rare: DataFrame, spec: SeriesSpec, r2_threshold: float, max_gap_us: int, more: tuple[str, ...] = ()) -> DataFrame:
    """Trend test and gap label on the rare above-fence rows, in the cascade's output columns and ``more``."""
    # Few rows are rare, and the test would slow down the pass over all readings.
    r2 = computed_here(trend_r2("p1", "p2", "p3"))
    flagged = rare.withColumn("r2", r2).where(F.col("r2") < F.lit(float32(r2_threshold)))
    potential = F.col("elapsed_us") >= F.lit(max_gap_us)
    return flagged.select(
        *spec.key,
        spec.time,
        F.col("d").alias("diff"),
        "r2",
        F.when(potential, F.lit(True)).alias("potential"),
        F.when(potential, F.col("elapsed_us")).alias("gap_us"),
        "p1",
        "p2",
        "p3",
        *more,
    )


def detect_cascade_relative(readings: DataFrame, k: float = 1.5, per_thousand: int = 1, r2_threshold: float = 0.9, max_gap_us: int = 3 * MINUTE_US, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """The cascade with a rarity limit that grows with the history of a series.

    A change is rare if fewer than ``per_thousand`` in a thousand of the series' changes have its size.
    Adds ``n``, how many have it, and ``n_changes``, how many there are.
    """
    key = list(spec.key)
    st = cascade_stages(readings, spec, k)
    totals = st.freq.groupBy(*key).agg(F.sum("n").alias("n_changes"))
    rare = st.above.join(st.freq, [*key, "d"]).join(totals, key).where(F.col("n") * 1000 < F.col("n_changes") * per_thousand)
    return finish_cascade(rare, spec, r2_threshold, max_gap_us, ("n", "n_changes")).drop("p1", "p2", "p3")


def calibrated_fences(freq: DataFrame, key: list[str], per_thousand: int = 1, k: float = 1.5, step: float = 0.5) -> DataFrame:
    """(key, q1, q3, k, upper): upper fences with the smallest multiplier that lets few enough changes through.

    The multiplier is the first of ``k``, ``k + step``, ... for which at most ``per_thousand`` in a thousand of the
    series' changes lie above the fence. Running totals from the largest change down find the smallest change
    that the fence may stand at, and the multiplier follows from it without a search. With Q1 = Q3 it changes
    nothing and is ``k``.
    """
    above = F.coalesce(F.sum("n").over(Window.partitionBy(*key).orderBy(F.desc("d")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(Window.partitionBy(*key))
    fits = freq.select(*key, "d", above.alias("_above"), total.alias("_total")).where(F.col("_above") * 1000 <= F.col("_total") * per_thousand)
    least = fits.groupBy(*key).agg(F.min("d").alias("_least"))
    quartiles = rounded_quartile_fences(freq, key, "d", k).select(*key, "q1", "q3").join(least, key)
    iqr = F.col("q3") - F.col("q1")
    # Whole numbers over a step of a half stay exact.
    steps = F.greatest(F.lit(0), F.ceil(F.try_divide(F.col("_least") - F.col("q3") - F.lit(k) * iqr, F.lit(step) * iqr)))
    own = F.when(iqr == 0, F.lit(k)).otherwise(F.lit(k) + F.lit(step) * steps)
    return quartiles.select(*key, "q1", "q3", own.alias("k")).withColumn("upper", F.col("q3") + F.col("k") * (F.col("q3") - F.col("q1")))


def detect_cascade_calibrated(readings: DataFrame, per_thousand: int = 1, max_frequency: int = 100, r2_threshold: float = 0.9, max_gap_us: int = 3 * MINUTE_US, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """The cascade with a fence multiplier of its own for each series, so that restless ones don't flood the findings.

    Rows are those of the cascade whose change is above their series' own fence, with its ``k`` and ``upper``.
    """
    key = list(spec.key)
    lg = history_lagged(readings, spec)
    freq = histogram(lg.rows, key, "d")
    fences = calibrated_fences(freq, key, per_thousand)
    above = lg.attach(fences).where(F.col("d") > F.col("upper"))
    st = CascadeStages(lagged=lg, freq=freq, fences=fences, above=above, spec=spec)
    return finish_cascade(st.rare(max_frequency), spec, r2_threshold, max_gap_us, ("k", "upper")).drop("p1", "p2", "p3")


def expected_by_line(earlier: list[str]) -> Column:
    """The value at a reading's own position of the least-squares line through the readings before it.

    ``earlier`` names their values, the latest first. NULL if one of them is NULL.
    """
    n = len(earlier)
    # The line's value one step ahead weighs the readings from the oldest, 1, to the latest, n.
    weights = [2 * (3 * i - n - 2) for i in range(n, 0, -1)]
    return sum((widened(c) * w for c, w in zip(earlier, weights, strict=True)), F.lit(0)) / F.lit(float(n * (n - 1)))


def detect_trend_breaks(readings: DataFrame, window: int = 10, k: float = 1.5, max_frequency: int = 100, max_gap_us: int = 3 * MINUTE_US, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Unusually large and rare changes that also leave the trend of the ``window`` readings before them.

    As the cascade, but a reading is held against the line through the readings before it, and passes if it is
    further than the upper fence from the line's value at its place. So spikes after flat stretches are found too.
    Readings with fewer earlier ones, or a NULL among these, don't pass.
    """
    if window < 2:
        raise ValueError("a line needs two readings at least")
    key = list(spec.key)
    st = cascade_stages_from(history_lagged(readings, spec, depth=window), k)
    rows = st.rare(max_frequency).withColumn("expected", computed_here(expected_by_line([f"p{i}" for i in range(1, window + 1)])))
    potential = F.col("elapsed_us") >= F.lit(max_gap_us)
    return rows.where(F.abs(F.col(spec.value) - F.col("expected")) > F.col("upper")).select(
        *key, spec.time, F.col("d").alias("diff"), "expected", F.when(potential, F.lit(True)).alias("potential"), F.when(potential, F.col("elapsed_us")).alias("gap_us")
    )


def detect_cascade(
    readings: DataFrame,
    k: float = 1.5,
    max_frequency: int = 100,
    r2_threshold: float = 0.9,
    max_gap_us: int = 3 * MINUTE_US,
    spec: SeriesSpec = TRAFFIC,
) -> DataFrame:
    """The cascade detector: changes that are unusually large, rare and not preceded by a trend.

    Per series, a row with absolute change d is emitted when
      1. d > Q3 + k(Q3 - Q1), the quartiles of all non-NULL d interpolated and rounded half to even;
      2. that d occurs fewer than ``max_frequency`` times in the whole history;
      3. the r2 of the least-squares line through the three previous values is below
         ``r2_threshold`` taken as a 32-bit float. A flat history (D = 0) has a NULL r2 and is
         never reported, nor are the first three rows of a series.
    Statistics use the whole history, before any row is filtered. The gap before the row only
    labels it: at least ``max_gap_us`` makes it ``potential`` with ``gap_us`` set, else both NULL.
    """
    return cascade_from(history_lagged(readings, spec), k, max_frequency, r2_threshold, max_gap_us)


def cascade_from(
    lg: Lagged,
    k: float = 1.5,
    max_frequency: int = 100,
    r2_threshold: float = 0.9,
    max_gap_us: int = 3 * MINUTE_US,
) -> DataFrame:
    """The cascade over rows already lagged by history_lagged (depth 3)."""
    st = cascade_stages_from(lg, k)
    return finish_cascade(st.rare(max_frequency), lg.spec, r2_threshold, max_gap_us)


def detect_cascade_approx(
    readings: DataFrame,
    k: float = 1.5,
    max_frequency: int = 100,
    r2_threshold: float = 0.9,
    max_gap_us: int = 3 * MINUTE_US,
    accuracy: int = 10_000,
    spec: SeriesSpec = TRAFFIC,
) -> DataFrame:
    """The cascade with sketch quartiles (``percentile_approx``) instead of exact ones.

    For histories whose distinct changes are too many for an exact histogram per series; the
    frequency of a candidate value is still counted exactly, but only for values above the fence.
    """
    key = list(spec.key)
    lg = history_lagged(readings, spec)
    fences = approx_quartile_fences(lg.rows, key, "d", k, accuracy)
    above = lg.attach(fences.select(*key, "upper")).where(F.col("d") > F.col("upper"))
    # The few rows above a fence are kept, as finding them takes a pass over all readings and they are needed twice.
    above = staged(above.select(*key, spec.time, "d", "elapsed_us", "p1", "p2", "p3"), "above-fence")
    # A fence separates whole values: all rows with a change above it are in ``above``, so their counts are complete.
    freq = histogram(above, key, "d")
    rare = above.join(freq.where(F.col("n") < max_frequency), [*key, "d"])
    return finish_cascade(rare, spec, r2_threshold, max_gap_us)


# ---------------------------------------------------------------------------------------------
# Signed changes of the point form.


def signed_stages(changes: Lagged, k: float = 1.5):
    """Fences (nearest rank) and the frequency table of the point form's signed changes."""
    key = list(changes.spec.key)
    freq = histogram(changes.rows, key, "diff")
    return histogram_fences(freq, key, k), freq


def signed_fence_rows(changes: Lagged, fences: DataFrame) -> DataFrame:
    """Points whose change lies strictly outside their series' nearest-rank fences."""
    key = list(changes.spec.key)
    f = fences.where(F.col("q1").isNotNull() & F.col("q3").isNotNull())
    rows = changes.attach(f.select(*key, "lower_threshold", "upper_threshold"))
    outside = (F.col("diff") < F.col("lower_threshold")) | (F.col("diff") > F.col("upper_threshold"))
    return rows.where(F.col("diff").isNotNull() & outside)


def detect_signed_changes(changes: Lagged, k: float = 1.5, max_frequency: int = 1000) -> DataFrame:
    """Rare signed changes outside nearest-rank fences, over point-form changes; (time, key, diff).

    A value is rare when it occurs at most ``max_frequency`` times among its series' changes; when no
    value of a series is rare, the rarity test is dropped for that series. Series with fewer than two
    changes have no Q1 and give no rows.
    """
    spec = changes.spec
    key = list(spec.key)
    fences, freq = signed_stages(changes, k)
    outside = signed_fence_rows(changes, fences)
    rare = rare_values(freq, key, "diff", max_frequency).select(*key, "diff")
    out = outside.join(rare, [*key, "diff"], "left_semi")
    return out.select(F.col(spec.time).alias("time"), *key, "diff")


def detect_signed(readings: DataFrame, k: float = 1.5, max_frequency: int = 1000, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """The signed-change detector over the point form of the readings; detector_id as decimal text."""
    out = detect_signed_changes(point_changes(readings, spec), k, max_frequency)
    return key_text(out, spec)


def signed_fence_exceedances(readings: DataFrame, k: float = 1.5, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Point-form changes outside their series' nearest-rank fences, before the rarity test."""
    ch = point_changes(readings, spec)
    fences, _ = signed_stages(ch, k)
    rows = signed_fence_rows(ch, fences)
    out = rows.select(F.col(spec.time).alias("time"), *spec.key, "diff", "lower_threshold", "upper_threshold")
    return key_text(out, spec)


def accepted_points(points: DataFrame) -> DataFrame:
    """Collector points that count as readings: measurement exactly 'traffic', a detector tag, a count."""
    ok = (
        (F.col("measurement") == "traffic")
        & F.col("tags").getItem("detector_id").isNotNull()
        & F.col("fields.count").isNotNull()
    )
    return points.where(ok).select(
        "time",
        F.col("tags").getItem("detector_id").alias("detector_id"),
        F.col("fields.count").alias("count"),
        "received_at",
    )


def detect_signed_points(points: DataFrame, k: float = 1.5, max_frequency: int = 1000) -> DataFrame:
    """The signed-change detector on raw collector points, each detector tag text its own series.

    Per series and time the point with the latest received_at (then the larger count) is kept.
    """
    spec = POINTS.with_(tiebreak=("received_at",))
    return detect_signed_changes(point_changes(accepted_points(points), spec), k, max_frequency)
