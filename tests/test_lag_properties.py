"""Randomized check of the bucketed lag: any bucket width and slicing gives the plain window's lags."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spikesift.operators import series
from spikesift.sources.tables import TRAFFIC_SCHEMA
from spikesift.spec import TRAFFIC
from tests.test_fixtures import plain_history

T0 = dt.datetime(2021, 6, 1)
LOADED = dt.datetime(2021, 7, 1)

row = st.tuples(
    st.sampled_from([1, 2, 3, None]),
    st.one_of(st.none(), st.integers(0, 40_000)),
    st.one_of(st.none(), st.integers(-3, 300)),
    st.integers(0, 2),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(row, min_size=1, max_size=60),
    bucket_s=st.sampled_from([7, 60, 3_600, 86_400]),
    bucket_rows=st.sampled_from([None, 1, 3, 10]),
)
def test_bucketed_lags_equal_one_window(spark, rows, bucket_s, bucket_rows):
    data = [
        (k, None if s is None else T0 + dt.timedelta(seconds=s), v, LOADED + dt.timedelta(days=d))
        for k, s, v, d in rows
    ]
    df = spark.createDataFrame(data, TRAFFIC_SCHEMA)
    spec = TRAFFIC.with_(bucket_us=bucket_s * 1_000_000, bucket_rows=bucket_rows)
    got = sorted(map(repr, series.history_window(df, spec).collect()))
    want = sorted(map(repr, plain_history(df).collect()))
    assert got == want
