"""Row-position lags of keyed series, computed without sending a whole series to one task.

A window partitioned by the series key alone sorts each series in a single task, so one busy
detector (or an unkeyed series) would bound the whole job. Here every series is cut into time
buckets: rows are windowed within (key, bucket), and the first rows of each bucket take their
predecessors from a small carry table holding, per bucket, the last rows before it. The carry
table has one row per non-empty bucket and is built from the last ``depth`` rows of every bucket,
so its size follows the number of buckets, never the rows of a series. The readings are shuffled
once, by (key, bucket); the carry table joins back on the same keys, so that join moves only the
carry table.

Buckets have a fixed width in time, which bounds their rows only while a sensor's rate is bounded.
A bucket holding more than ``spec.bucket_rows`` rows (a burst, a mis-keyed feed, one key carrying a
large share of all data) is cut into equal time slices, enough that each holds about that many
rows on average. The list of such buckets comes from one map-side-combined count per (key,
bucket) over a sample of the rows; it has at most about rows / bucket_rows entries, and it is broadcast only when its counted size
is under SPLITS_BROADCAST_ROWS, else joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikesift.functions.columns import epoch_us, from_epoch_us, micros_between, widened
from spikesift.session import staged
from spikesift.spec import TRAFFIC, SeriesSpec

BUCKET = "_bucket"
RN = "_rn"
CNT = "_cnt"
PREV_TIME = "_prev_time"


CARRY = "_carry"


@dataclass
class Lagged:
    """Windowed rows of every (key, bucket) and the carry table that completes their lags.

    ``carry`` holds one row per non-empty bucket: key columns, BUCKET and CARRY, an array with the
    values 1..depth rows before the bucket's first row (as BIGINT) and, last, that previous row's
    time in epoch microseconds. Keeping it one array means every consumer reads the same columns,
    so Spark computes the carry table once even when the lagged rows feed several branches.
    """

    windowed: DataFrame
    carry: DataFrame
    spec: SeriesSpec
    depth: int
    names: list[str]
    prev_time: bool
    value_type: object
    post: Callable[[DataFrame], DataFrame] | None = None

    @property
    def key(self) -> list[str]:
        return list(self.spec.key)

    @property
    def rows(self) -> DataFrame:
        """Every row with its lags (and PREV_TIME when asked for), partitioned by (key, bucket)."""
        return self.resolve(self.carry, how="left")

    def attach(self, per_key: DataFrame, how: str = "inner") -> DataFrame:
        """The lagged rows with their series' columns from a one-row-per-key table.

        The per-key table joins the carry table (one row per bucket), and the result joins the
        windowed rows on (key, bucket), the partitioning they already have: only small tables
        move, and a busy series is never gathered into one task.
        """
        return self.resolve(self.carry.join(per_key, on=self.key, how=how), how=how)

    def resolve(self, carry: DataFrame, how: str) -> DataFrame:
        j = self.windowed.join(carry, on=[BUCKET, *self.key], how=how)
        rn = F.col(RN)
        c = F.col(CARRY)
        out = {}
        for i, name in enumerate(self.names, start=1):
            e = F.when(rn > i, F.col(f"_l{i}"))
            for pos in range(1, i + 1):
                e = e.when(rn == pos, c[i - pos].cast(self.value_type))
            out[name] = e
        if self.prev_time:
            prev_us = c[self.depth]
            out[PREV_TIME] = F.when(rn > 1, F.col("_lt")).otherwise(from_epoch_us(prev_us))
        helper = [RN, CNT, CARRY, *[f"_l{i}" for i in range(1, self.depth + 1)]] + (["_lt"] if self.prev_time else [])
        rows = j.withColumns(out).drop(*helper)
        return self.post(rows) if self.post else rows

    def then(self, post: Callable[[DataFrame], DataFrame]) -> "Lagged":
        """The same lags with ``post`` applied to the resolved rows (after any attach)."""
        prior = self.post
        return replace(self, post=(lambda r: post(prior(r))) if prior else post)


@dataclass
class StoredLags:
    """Lagged rows kept in a table, which detectors go over as often as they need without sorting them again."""

    rows: DataFrame
    spec: SeriesSpec
    few: bool

    def attach(self, per_key: DataFrame, how: str = "inner") -> DataFrame:
        """The rows with their series' columns from a one-row-per-key table, which is broadcast if there are few series."""
        return self.rows.join(F.broadcast(per_key) if self.few else per_key, on=list(self.spec.key), how=how)


# Whether a stored row is among the first rows of its bucket, whose lags reach into earlier buckets, or among the last.
OPENS = "_opens"
CLOSES = "_closes"
# Tables with a row per series are broadcast up to this many rows.
FEW_SERIES = 500_000


def with_bucket_lags(lg: Lagged) -> DataFrame:
    """The rows with the lags and elapsed_us that their own bucket gives, to be stored and read by ``stored_lags``."""
    rn, own = F.col(RN), {f"_l{i}": name for i, name in enumerate(lg.names, start=1)}
    rows = lg.windowed.withColumnsRenamed(own | {"_lt": PREV_TIME})
    rows = rows.withColumns({OPENS: rn <= lg.depth, CLOSES: rn > F.col(CNT) - lg.depth})
    return with_change(rows, lg.spec).drop("d", BUCKET, RN, CNT)


def stored_lags(rows: DataFrame, spec: SeriesSpec, depth: int) -> StoredLags:
    """The history window of stored rows from ``with_bucket_lags``, one per key and time.

    Only the first rows of each bucket lack lags. The rows before them are the last ones of earlier buckets, so a
    window over these few rows completes them, and the others are read as they are.
    """
    key, lags = list(spec.key), [f"p{i}" for i in range(1, depth + 1)]
    w = Window.partitionBy(*key).orderBy(spec.time)
    edges = rows.where(F.col(OPENS) | F.col(CLOSES)).select(*key, spec.time, spec.value, OPENS)
    edges = edges.withColumns({c: F.lag(spec.value, i).over(w) for i, c in enumerate(lags, start=1)} | {PREV_TIME: F.lag(spec.time, 1).over(w)})
    first = staged(with_change(edges.where(OPENS), spec).drop(OPENS), "first-of-buckets")
    few = first.select(*key).distinct().count() <= FEW_SERIES
    others = rows.where(~F.col(OPENS)).withColumn("d", change_size(spec)).select(*first.columns)
    return StoredLags(others.unionByName(first), spec, few)


# A bucket may be cut into at most this many slices; BUCKET = coarse bucket * SPLIT_BASE + slice.
SPLIT_BASE = 1 << 24
# The list of split buckets is broadcast only up to this many entries (a few tens of MB).
SPLITS_BROADCAST_ROWS = 500_000
# Expected sampled rows of a bucket at the row limit, and the seed of that sample.
SAMPLE_ROWS = 10_000
SAMPLE_SEED = 7
COARSE = "_coarse"
PARTS = "_parts"


def coarse_bucket(spec: SeriesSpec) -> Column:
    return F.floor(epoch_us(spec.time) / F.lit(spec.bucket_us))


def bucket_splits(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """(key, COARSE, PARTS): every fixed-width bucket with more than spec.bucket_rows rows, and the
    number of equal time slices it is cut into.

    Rows are counted in a fixed-seed Bernoulli sample sized so that a bucket at the limit has about
    SAMPLE_ROWS sampled rows (an error near 1%); with small limits every row counts. The estimate
    only decides how buckets are cut, which never changes a result. The count is combined on the
    map side, so only one partial count per (key, bucket) and task is shuffled."""
    fraction = min(1.0, SAMPLE_ROWS / spec.bucket_rows)
    rows = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=SAMPLE_SEED)
    n = (F.count(F.lit(1)) / F.lit(fraction)).alias("_n")
    heavy = rows.withColumn(COARSE, coarse_bucket(spec)).groupBy(*spec.key, COARSE).agg(n).where(F.col("_n") > F.lit(spec.bucket_rows))
    parts = F.least(F.ceil(F.col("_n") / F.lit(spec.bucket_rows)), F.lit(SPLIT_BASE - 1)).cast("long")
    return heavy.select(*spec.key, COARSE, parts.alias(PARTS))


def with_bucket(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Adds the bucket of every row. Buckets grow with time, so their order is the series order.

    Rows of a fixed-width bucket holding more than spec.bucket_rows rows go to one of PARTS equal
    time slices of it; all rows of one time share a slice. Deciding this counts sampled rows per
    (key, bucket) once, a job over the key and time columns only.
    """
    coarse = df.withColumn(COARSE, coarse_bucket(spec))
    plain = (F.col(COARSE) * F.lit(SPLIT_BASE)).cast("long")
    if spec.bucket_rows is None:
        return coarse.withColumn(BUCKET, plain).drop(COARSE)
    splits = bucket_splits(df, spec)
    n_splits = splits.count()
    if n_splits == 0:
        return coarse.withColumn(BUCKET, plain).drop(COARSE)
    side = F.broadcast(splits) if n_splits <= SPLITS_BROADCAST_ROWS else splits
    j = coarse.join(side, on=[*spec.key, COARSE], how="left")
    # Slice width rounded up, so PARTS slices cover the bucket; offset and width are whole microseconds.
    j = j.withColumns(
        {
            "_off": F.pmod(epoch_us(spec.time), F.lit(spec.bucket_us)),
            "_sw": F.ceil(F.lit(spec.bucket_us) / F.col(PARTS)).cast("long"),
        }
    )
    piece = F.coalesce(F.expr("_off div _sw"), F.lit(0))
    return j.withColumn(BUCKET, plain + piece).drop(COARSE, PARTS, "_off", "_sw")


def _hash_by_bucket(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    # The bucket comes first here and in all that follows: sorting compares rows by their first column at little cost, and
    # there are far more buckets than series in most data. Joins and windows need the same sequence, or they sort again.
    return df.repartition(BUCKET, *spec.key)


def in_buckets(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """The rows that belong to a series, with their bucket and partitioned by (key, bucket)."""
    # Rows without a key or time belong to no series. Stating this at the base, and that the bucket is never
    # NULL, keeps every branch that starts here identical: joins on (key, bucket) add no inferred filter to one
    # branch only, so Spark reuses the one shuffle of the readings. A filter on the bucket would compute it twice.
    placed = F.col(spec.time).isNotNull()
    for k in spec.key:
        placed = placed & F.col(k).isNotNull()
    return _hash_by_bucket(with_bucket(df.where(placed), spec).withColumn(BUCKET, F.coalesce(BUCKET, F.lit(0))), spec)


def latest_per_time(df: DataFrame, spec: SeriesSpec, tiebreak: tuple[str, ...]) -> DataFrame:
    """One row per key and time: the greatest by ``tiebreak`` then value (NULL below any number).

    Expects rows already hash-partitioned by (key, bucket). They are sorted once, and the lags that follow take
    them in the same order; a grouping with the greatest row of each time would sort and copy them far more slowly.
    """
    order = [*tiebreak, spec.value]
    w = Window.partitionBy(BUCKET, *spec.key).orderBy(F.col(spec.time).asc(), *[F.col(c).asc_nulls_first() for c in order])
    rows = df.select(*spec.key, BUCKET, spec.time, *order, F.lead(spec.time).over(w).alias("_next"))
    return rows.where(F.col("_next").isNull() | (F.col("_next") != F.col(spec.time))).drop("_next")


def latest_readings_of(lg: Lagged) -> DataFrame:
    """(key, time, value): the last row of each start time in series order, which is the latest import.

    All rows of one time are in one bucket, so this reads the shuffled rows that the lags come from.
    """
    spec = lg.spec
    following = F.lead(spec.time).over(Window.partitionBy(BUCKET, *spec.key).orderBy(*spec.order()))
    rows = lg.windowed.select(*spec.key, spec.time, spec.value, following.alias("_next"))
    return rows.where(F.col("_next").isNull() | (F.col("_next") != F.col(spec.time))).drop("_next")


def lag_series(
    df: DataFrame,
    spec: SeriesSpec = TRAFFIC,
    depth: int = 1,
    prev_time: bool = False,
    names: list[str] | None = None,
    dedupe_by: tuple[str, ...] | None = None,
    drop_null_values: bool = False,
) -> Lagged:
    """Lags 1..depth rows back in each series (NULL where there is no such row).

    names:            output names of the lags (default p1..p<depth>).
    prev_time:        also give PREV_TIME, the previous row's time.
    drop_null_values: drop rows whose value is NULL first.
    dedupe_by:        keep one row per key and time, the greatest by these columns then value.
    """
    names = names or [f"p{i}" for i in range(1, depth + 1)]
    key = list(spec.key)
    value_type = df.schema[spec.value].dataType
    src = df.where(F.col(spec.value).isNotNull()) if drop_null_values else df
    b = in_buckets(src, spec)
    if dedupe_by is not None:
        b = latest_per_time(b, spec, dedupe_by)
        order = [F.col(spec.time).asc()]
    else:
        order = spec.order()

    w = Window.partitionBy(BUCKET, *key).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lags = {f"_l{i}": F.lag(spec.value, i).over(w) for i in range(1, depth + 1)}
    m = b.withColumns({RN: F.row_number().over(w), CNT: F.count(F.lit(1)).over(whole), **lags})
    if prev_time:
        m = m.withColumn("_lt", F.lag(spec.time, 1).over(w))

    # The last `depth` rows of each bucket; then, for each bucket, the `depth` rows before its first.
    tails = m.where(F.col(RN) > F.col(CNT) - depth).select(
        *key, BUCKET, RN, CNT, widened(spec.value).alias("_v"), epoch_us(spec.time).alias("_t")
    )
    wt = Window.partitionBy(*key).orderBy(BUCKET, RN)
    packed = F.array(*[F.lag("_v", i).over(wt) for i in range(1, depth + 1)], F.lag("_t", 1).over(wt))
    carry = (
        tails.withColumn(CARRY, packed)
        .where(F.col(RN) == F.greatest(F.lit(1), F.col(CNT) - depth + 1))
        .select(*key, BUCKET, CARRY)
    )
    return Lagged(m, carry, spec, depth, names, prev_time, value_type)


# ---------------------------------------------------------------------------------------------
# Keyed per-row operators over the readings table.


def previous_reading(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Each reading with the previous count of its series, by position (across any outage)."""
    lg = lag_series(readings, spec, depth=1, names=["prev_count"])
    return lg.rows.select(*spec.key, spec.time, spec.value, "prev_count")


def signed_diff(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """count - previous count as BIGINT, stamped with the later time; rows without one are omitted."""
    lg = lag_series(readings, spec, depth=1)
    diff = widened(spec.value) - widened("p1")
    return lg.rows.select(*spec.key, spec.time, diff.alias("diff")).where(F.col("diff").isNotNull())


def abs_diff(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """|count - previous count| as BIGINT; NULL on the first row and next to a NULL count."""
    lg = lag_series(readings, spec, depth=1)
    d = F.abs(widened(spec.value) - widened("p1"))
    return lg.rows.select(*spec.key, spec.time, d.alias("d"))


def elapsed(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Microseconds since the previous row of the series; NULL on the first row."""
    lg = lag_series(readings, spec, depth=1, prev_time=True)
    return lg.rows.select(*spec.key, spec.time, micros_between(PREV_TIME, spec.time).alias("elapsed_us"))


def change_size(spec: SeriesSpec) -> Column:
    return F.abs(widened(spec.value) - widened("p1"))


def with_change(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Adds d = |value - p1| (BIGINT) and elapsed_us, the microseconds since the previous row."""
    return rows.withColumns(
        {"d": change_size(spec), "elapsed_us": micros_between(PREV_TIME, spec.time)}
    ).drop(PREV_TIME)


def history_lagged(readings: DataFrame, spec: SeriesSpec = TRAFFIC, depth: int = 3) -> Lagged:
    """The analysis window: p1..p<depth>, d = |value - p1| and elapsed_us on every resolved row."""
    return lag_series(readings, spec, depth=depth, prev_time=True).then(lambda r: with_change(r, spec))


def history_window(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Per reading: count, the three previous counts, the size of its change and the time since the last row."""
    rows = history_lagged(readings, spec).rows
    return rows.select(*spec.key, spec.time, spec.value, "p1", "p2", "p3", "d", "elapsed_us")


# ---------------------------------------------------------------------------------------------
# The point form: NULL values dropped and one point per key and time, the latest import winning.


def key_text(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Series key columns as decimal text, the key form of the point store."""
    return df.withColumns({k: F.col(k).cast("string") for k in spec.key})


def point_changes(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> Lagged:
    """The point form, lagged: rows with a NULL value dropped, then one point per key and time.

    The point kept is the greatest by the spec's tie-break columns, then the larger value. Resolved
    rows carry diff, the signed change (NULL on the first point of a series).
    """
    lg = lag_series(readings, spec, depth=1, dedupe_by=spec.tiebreak, drop_null_values=True)
    return lg.then(lambda r: with_signed(r, spec))


def with_signed(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Adds diff = value - p1 as BIGINT."""
    return rows.withColumn("diff", widened(spec.value) - widened("p1"))


def point_diffs(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """(time, detector_id text, diff) for every point of the point form that has a predecessor."""
    rows = point_changes(readings, spec).rows.where(F.col("diff").isNotNull())
    return key_text(rows, spec).select(F.col(spec.time).alias("time"), *spec.key, "diff")


def non_negative_diff(readings: DataFrame, spec: SeriesSpec = TRAFFIC) -> DataFrame:
    """Point-form signed changes with falls removed (not clamped); zeros stay."""
    return point_diffs(readings, spec).where(F.col("diff") >= 0)


# ---------------------------------------------------------------------------------------------
# Ordering.


STRETCH_US = 10 * 60 * 1_000_000


def ordered_series(readings: DataFrame, spec: SeriesSpec = TRAFFIC, detector=None) -> DataFrame:
    """All rows in time order across series (time, key, tie-breaks, value NULL first), numbered by seq.

    Rows are numbered within stretches of ten minutes, and each stretch starts after the rows of all
    earlier ones, so no task orders more than a stretch. Rows equal in all of the order get their numbers
    in any sequence.
    """
    df = readings if detector is None else readings.where(F.col(spec.key[0]) == F.lit(detector))
    order = (
        [F.col(spec.time).asc()]
        + [F.col(k).asc() for k in spec.key]
        + [F.col(c).asc() for c in spec.tiebreak]
        + [F.col(spec.value).asc_nulls_first()]
    )
    # A row without a time comes first, as NULL does in the order.
    stretch = F.coalesce(F.floor(epoch_us(spec.time) / F.lit(STRETCH_US)), F.lit(-(2**62)))
    return numbered(df, stretch, order, "seq")


def numbered(df: DataFrame, stretch: Column, order: list[Column], name: str) -> DataFrame:
    """Numbers rows 1..n in the given order, whose first term must never fall where ``stretch`` rises.

    Each stretch is numbered by itself, and the sizes of the earlier ones, a row per stretch, are added.
    """
    cut = df.withColumn("_part", stretch)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rows = cut.withColumn("_row", F.row_number().over(Window.partitionBy("_part").orderBy(*order))).join(starts, "_part")
    return rows.withColumn(name, F.col("_before") + F.col("_row")).drop("_part", "_row", "_before")
