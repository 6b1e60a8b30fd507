"""Hand-sized series with known answers for every branch of the detectors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spikesift.functions.columns import trend_fit
from spikesift.operators import series, stats
from spikesift.plans import detect
from spikesift.sources.tables import TRAFFIC_SCHEMA
from spikesift.spec import EXTRACT, TRAFFIC

T0 = dt.datetime(2020, 1, 1)
LOADED = dt.datetime(2020, 2, 1)
STEPS = [1, 2, 1, 2, 1, 2, 22, 23, 22, 23, 23, 23, 2, 3, 2, 3, 4, 5, 27, 28, 27, 28, 28, 5, 6, 5, 6, 30]


def step_times():
    t, out = T0, []
    for i in range(len(STEPS)):
        if i:
            t += dt.timedelta(seconds={23: 180, 27: 179}.get(i, 90))
        out.append(t)
    return out


def readings(spark, rows):
    return spark.createDataFrame(rows, TRAFFIC_SCHEMA)


@pytest.fixture(scope="module")
def steps(spark):
    times = step_times()
    return readings(spark, [(7, t, v, LOADED) for t, v in zip(times, STEPS)])


def index_of(times, ts):
    return times.index(ts)


def test_cascade_on_steps(steps):
    times = step_times()
    rows = detect.detect_cascade(steps).orderBy("starttime").collect()
    assert [index_of(times, r.starttime) for r in rows] == [6, 23, 27]
    first, gap, last = rows
    assert (first.diff, first.r2, first.potential, first.gap_us) == (20, 0.0, None, None)
    assert (gap.diff, gap.r2, gap.potential, gap.gap_us) == (23, pytest.approx(0.75), True, 180_000_000)
    assert (last.diff, last.potential, last.gap_us) == (24, None, None)
    assert (last.p1, last.p2, last.p3) == (6, 5, 6)


def test_rarity_is_strict(steps):
    assert detect.detect_cascade(steps, max_frequency=1).count() == 0
    assert detect.detect_cascade(steps, max_frequency=2).count() == 3


def test_rise_on_steps(steps):
    times = step_times()
    got = sorted(index_of(times, r.starttime) for r in detect.detect_rise(steps).collect())
    assert got == [6, 18, 27]


def test_two_sided_labels(steps):
    kinds = [r.kind for r in detect.detect_iqr(steps).collect()]
    assert kinds.count("POSITIVE") == 5 and kinds.count("NEGATIVE") == 22


def test_signed_detector_on_steps(steps):
    times = step_times()
    got = sorted(index_of(times, r.time) for r in detect.detect_signed(steps).collect())
    assert got == [6, 12, 18, 23, 27]


def test_fences_on_steps(steps):
    v = stats.value_fences(steps).first()
    a = stats.abs_diff_fences(steps).first()
    s = stats.signed_diff_fences(steps).first()
    n = stats.non_negative_diff_fences(steps).first()
    assert (v.lower, v.upper) == (-29.5, 54.5)
    assert (a.lower, a.upper) == (1, 1)
    assert (s.lower_threshold, s.upper_threshold) == (-4, 4)
    assert (n.lower_threshold, n.upper_threshold) == (1, 1)


def test_histogram_and_gaps_on_steps(steps):
    hist = {r.d: r.n for r in stats.diff_histogram(steps).collect()}
    assert hist == {None: 0, 0: 3, 1: 19, 20: 1, 21: 1, 22: 1, 23: 1, 24: 1}
    gaps = [r.elapsed_us for r in stats.gap_profile(steps).collect()]
    assert gaps == [90_000_000, 179_000_000, 180_000_000, None]
    assert series.non_negative_diff(steps).count() == 19


@pytest.mark.parametrize(
    "values, interpolated, nearest",
    [
        ([0, 1, 4], (0, 2, -3, 5), (0, 1, -1.5, 2.5)),
        ([0, 3, 4], (2, 4, -1, 7), (0, 3, -4.5, 7.5)),
        ([10, 20, 30, 40, 50], (20, 40, -10, 70), (10, 40, -35, 85)),
        ([7], (7, 7, 7, 7), (None, 7, None, None)),
    ],
)
def test_quartile_rules(spark, values, interpolated, nearest):
    raw = readings(spark, [(1, T0 + dt.timedelta(seconds=90 * i), v, LOADED) for i, v in enumerate(values)])
    f = stats.value_fences(raw).first()
    assert (f.q1, f.q3, f.lower, f.upper) == interpolated
    # A point-form series whose signed changes are exactly `values`.
    counts, c = [0], 0
    for v in values:
        c += v
        counts.append(c)
    pts = readings(spark, [(1, T0 + dt.timedelta(seconds=90 * i), v, LOADED) for i, v in enumerate(counts)])
    key = list(TRAFFIC.key)
    q = stats.nearest_rank_fences(series.point_changes(pts).rows, key).first()
    assert (q.q1, q.q3, q.lower_threshold, q.upper_threshold) == nearest


@pytest.mark.parametrize(
    "p, expect",
    [
        ((2, 1, 2), (0.0, 0.0, 2.0)),
        ((5, 1, 0), (25 / 28, -5 / 14, 19 / 7)),
        ((5, 4, 3), (1.0, -1.0, 6.0)),
        ((5, 5, 5), (None, None, None)),
        ((5, 7, None), (1.0, 0.5, -1.5)),
        ((5, None, None), (None, None, None)),
    ],
)
def test_trend_fit(spark, p, expect):
    df = spark.createDataFrame([p], "p1 smallint, p2 smallint, p3 smallint")
    fit = trend_fit("p1", "p2", "p3")
    r = df.select(fit["r2"], fit["slope"], fit["intercept"]).first()
    for got, want in zip(r, expect):
        assert (got is None and want is None) or got == pytest.approx(want)


def test_float_threshold_rejects_near_trend(spark):
    # r2 of 0, 2911, 3691 is 0.8999999868: below 0.9, above 0.9 as a 32-bit float.
    base = [0, 2911, 3691]
    vals = base + [20000] + [0] * 40
    df = readings(spark, [(3, T0 + dt.timedelta(seconds=90 * i), v, LOADED) for i, v in enumerate(vals)])
    assert detect.detect_cascade(df).where(F.col("diff") == 16309).count() == 0


def test_nothing_rare_keeps_every_value(spark):
    vals = [0] * 9 + [10, 0, 10, 0]
    df = readings(spark, [(4, T0 + dt.timedelta(seconds=90 * i), v, LOADED) for i, v in enumerate(vals)])
    assert detect.detect_signed(df, max_frequency=1).count() == 4
    df2 = readings(spark, [(4, T0 + dt.timedelta(seconds=90 * i), v, LOADED) for i, v in enumerate(vals + [1])])
    assert detect.detect_signed(df2, max_frequency=1).count() == 1


def test_empty_and_short_series(spark):
    empty = readings(spark, [])
    assert detect.detect_cascade(empty).count() == 0
    assert detect.detect_cascade(empty).columns == ["detector_id", "starttime", "diff", "r2", "potential", "gap_us", "p1", "p2", "p3"]
    for n in (1, 2, 3):
        df = readings(spark, [(9, T0 + dt.timedelta(seconds=90 * i), 100 * (i % 2), LOADED) for i in range(n)])
        assert detect.detect_cascade(df).count() == 0
        if n < 3:
            assert detect.detect_signed(df).count() == 0


def test_null_counts_blank_changes(spark):
    df = readings(spark, [(1, T0 + dt.timedelta(seconds=90 * i), v, LOADED) for i, v in enumerate([3, None, 9])])
    assert [r.d for r in series.abs_diff(df).orderBy("starttime").collect()] == [None, None, None]
    assert [r.diff for r in series.point_diffs(df).collect()] == [6]


def test_widened_change_does_not_overflow(spark):
    df = readings(spark, [(1, T0, 32767, LOADED), (1, T0 + dt.timedelta(seconds=90), -1, LOADED), (1, T0 + dt.timedelta(seconds=180), 32767, LOADED)])
    assert [r.d for r in series.abs_diff(df).orderBy("starttime").collect()] == [None, 32768, 32768]
    assert [r.diff for r in series.signed_diff(df).orderBy("starttime").collect()] == [-32768, 32768]


def test_ties_do_not_depend_on_input_order(spark):
    rows = [(1, T0, 5, LOADED), (1, T0, 9, LOADED + dt.timedelta(days=1)), (1, T0 + dt.timedelta(seconds=90), 7, LOADED)]
    a = series.history_window(readings(spark, rows)).collect()
    b = series.history_window(readings(spark, list(reversed(rows))).repartition(3)).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_lags_do_not_depend_on_bucket_width(spark, sf001):
    from spikesift.sources.tables import read_table

    t = read_table(spark, sf001, "traffic").where(F.col("detector_id").isin(1, 133, 586))
    wide = series.history_window(t, TRAFFIC).collect()
    narrow = series.history_window(t, TRAFFIC.with_(bucket_us=45 * 1_000_000)).collect()
    assert sorted(map(repr, wide)) == sorted(map(repr, narrow))


def test_unkeyed_lag_over_empty_buckets_equals_plain_lag(spark):
    times = [T0 + dt.timedelta(seconds=s) for s in (0, 10, 3600, 3610, 30000, 30001, 90000)]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "starttime timestamp_ntz, count smallint")
    got = series.previous_reading(df, EXTRACT.with_(bucket_us=600 * 1_000_000)).orderBy("starttime").collect()
    assert [r.prev_count for r in got] == [None, 0, 1, 2, 3, 4, 5]
    # One series is the hottest key there is: slicing its buckets keeps the same lags.
    sliced = series.previous_reading(df, EXTRACT.with_(bucket_rows=1)).orderBy("starttime").collect()
    assert [r.prev_count for r in sliced] == [None, 0, 1, 2, 3, 4, 5]


def plain_history(df):
    """history_window by one window per detector: the direct form, fine for a few rows."""
    w = Window.partitionBy("detector_id").orderBy("starttime", "loaded_at", F.col("count").asc_nulls_first())
    lags = {f"p{i}": F.lag("count", i).over(w) for i in (1, 2, 3)}
    out = df.where(F.col("starttime").isNotNull() & F.col("detector_id").isNotNull()).withColumns(lags)
    out = out.withColumn("_pt", F.lag("starttime", 1).over(w))
    return out.select(
        "detector_id", "starttime", "count", "p1", "p2", "p3",
        F.abs(F.col("count").cast("long") - F.col("p1").cast("long")).alias("d"),
        F.timestamp_diff("MICROSECOND", F.col("_pt"), F.col("starttime")).alias("elapsed_us"),
    )


def test_hot_buckets_are_sliced_without_changing_lags(spark):
    # A burst: 60 readings one second apart inside one six-hour bucket, a run of copies at one
    # time, a NULL count, and a quiet second detector.
    rows = [(1, T0 + dt.timedelta(seconds=s), (s * 7) % 11, LOADED) for s in range(60)]
    rows += [(1, T0 + dt.timedelta(seconds=30), 4, LOADED)] * 5
    rows += [(1, T0 + dt.timedelta(seconds=45), None, LOADED)]
    rows += [(2, T0 + dt.timedelta(seconds=90 * i), i, LOADED) for i in range(8)]
    df = readings(spark, rows)
    sliced_spec = TRAFFIC.with_(bucket_rows=4)
    assert series.bucket_splits(df.withColumn(series.COARSE, series.coarse_bucket(sliced_spec)), sliced_spec).count() == 2
    sliced = series.history_window(df, sliced_spec).collect()
    fixed = series.history_window(df, TRAFFIC.with_(bucket_rows=None)).collect()
    plain = plain_history(df).collect()
    assert sorted(map(repr, sliced)) == sorted(map(repr, fixed)) == sorted(map(repr, plain))
    assert len(sliced) == len(rows)


def test_sliced_buckets_keep_the_point_form_and_cascade(spark, sf001):
    from spikesift.sources.tables import read_table

    t = read_table(spark, sf001, "traffic")
    small = TRAFFIC.with_(bucket_rows=50)
    a = detect.detect_cascade(t, spec=small).collect()
    b = detect.detect_cascade(t).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    pa = series.point_changes(t, small).rows.drop(series.BUCKET).collect()
    pb = series.point_changes(t, TRAFFIC).rows.drop(series.BUCKET).collect()
    assert sorted(map(repr, pa)) == sorted(map(repr, pb))
    for run in (detect.detect_iqr, detect.detect_signed):
        assert sorted(map(repr, run(t, spec=small).collect())) == sorted(map(repr, run(t).collect()))


def test_sliced_buckets_join_by_shuffle_beyond_the_broadcast_limit(spark, monkeypatch):
    # A limit of zero entries forces the shuffled join of the split list.
    monkeypatch.setattr(series, "SPLITS_BROADCAST_ROWS", 0)
    rows = [(3, T0 + dt.timedelta(seconds=s), s % 5, LOADED) for s in range(40)]
    df = readings(spark, rows)
    sliced = series.history_window(df, TRAFFIC.with_(bucket_rows=6)).collect()
    plain = plain_history(df).collect()
    assert sorted(map(repr, sliced)) == sorted(map(repr, plain))
