"""Every query with a SQL statement returns the same rows as DuckDB running that statement."""

from __future__ import annotations

import pytest

from spikesift import jobs
from spikesift.oracle import statements
from tests.compare import same_rows
from tests.conftest import duck_for, sample

ORDERED = {"gap_profile", "anomaly_report", "read_point_series", "top_anomalous_detectors"}
NAMES = sorted(statements())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name, folder):
    """At sf0.01 and on the small tables with NULLs, repeated rows and repeated keys."""
    root = sample(folder)
    got = getattr(jobs, name)(spark, root).toPandas()
    want = duck_for(root).execute(statements()[name]).df()
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    ok, why = same_rows(got, want, ordered=name in ORDERED)
    assert ok, f"{name} on {folder}: {why}"
