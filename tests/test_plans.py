"""Plan shape and properties of the detectors that hold at any scale.

Each detector reads the readings once and shuffles them once (every branch reuses that exchange),
runs no Python, and gives results that depend neither on how many shuffle partitions there are
nor on the rows of other detectors.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from spikesift.operators import series
from spikesift.plans import detect, reports
from spikesift.sources.tables import read_table
from tests.conftest import sample

DETECTORS = {
    "rise": lambda t: detect.detect_rise(t),
    "iqr": lambda t: detect.detect_iqr(t),
    "cascade": lambda t: detect.detect_cascade(t),
    "signed": lambda t: detect.detect_signed(t),
    "history_window": lambda t: series.history_window(t),
    "quality_report": lambda t: reports.readings_quality_report(t),
}


def lag_shuffles(plan: str) -> set[str]:
    """Ids of the distinct (key, bucket) shuffles; a reused exchange repeats its original's id."""
    return set(re.findall(r"Exchange hashpartitioning\([^)]*_bucket[^)]*\), REPARTITION_BY_COL, \[plan_id=(\d+)\]", plan))


def executed_plan(df) -> str:
    """The final adaptive plan of ``df`` after running it."""
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def traffic(spark):
    return read_table(spark, sample("sf0.001"), "traffic")


@pytest.mark.parametrize("name", sorted(DETECTORS))
def test_readings_are_shuffled_once_and_no_python_runs(traffic, name):
    plan = executed_plan(DETECTORS[name](traffic))
    assert "isFinalPlan=true" in plan
    assert len(lag_shuffles(plan)) == 1, plan
    # The quality report reads the rows a second time for its per-detector counts, without a shuffle
    # of rows: those counts are combined on the map side.
    value_scans = [s for s in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if "count" in s]
    assert len(value_scans) == (2 if name == "quality_report" else 1), plan
    assert not re.search(r"Python|ArrowEval|InPandas", plan)


@pytest.mark.parametrize("detector", [detect.detect_cascade, detect.detect_trend_breaks])
def test_the_pass_over_all_readings_divides_nothing(traffic, detector):
    # Trend tests are for the few rare changes, and the bucket is computed where it is added.
    plan = executed_plan(detector(traffic))
    conditions = [line for line in plan.splitlines() if re.search(r"Join|Filter", line) and "FileScan" not in line]
    assert conditions and not [line for line in conditions if " / " in line]


def test_readings_are_sorted_by_bucket_first_and_not_again_for_joins(traffic):
    plan = executed_plan(detect.detect_cascade_relative(traffic))
    sorts = [re.findall(r"(\w+)#", order) for order in re.findall(r"Sort \[([^\]]*)\]", plan)]
    assert {s[0] for s in sorts if "starttime" in s} == {"_bucket"}
    assert not [s for s in sorts if s[:2] == ["detector_id", "_bucket"] and "_rn" not in s], plan


def test_hourly_chart_reads_all_readings_once(traffic):
    plan = executed_plan(reports.hourly_chart_series(traffic))
    assert len(lag_shuffles(plan)) == 1
    # A second read is for readings without a detector or time only.
    scans = [line for line in plan.splitlines() if re.search(r"FileScan parquet \[[^\]]*count", line)]
    assert len([line for line in scans if "IsNull(starttime)" not in line]) == 1, plan


def test_approximate_cascade_counts_changes_from_the_rows_it_kept(traffic):
    plan = executed_plan(detect.detect_cascade_approx(traffic))
    assert not lag_shuffles(plan), plan


def test_agreement_shares_one_lag_of_the_raw_readings(traffic):
    plan = executed_plan(reports.detector_agreement(traffic))
    # One lag of the raw readings and one of the point form.
    assert len(lag_shuffles(plan)) == 2


def test_results_do_not_depend_on_shuffle_partitions(spark):
    t = read_table(spark, sample("sf0.01"), "traffic")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    runs = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            runs.append(sorted(map(repr, detect.detect_cascade(t).collect())))
            runs.append(sorted(map(repr, detect.detect_signed(t).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0] == runs[2] and runs[1] == runs[3]
    assert len(runs[0]) > 0


def test_a_detector_does_not_depend_on_other_detectors(spark):
    t = read_table(spark, sample("sf0.01"), "traffic")
    whole = detect.detect_cascade(t)
    ids = [r[0] for r in whole.select("detector_id").distinct().orderBy("detector_id").limit(3).collect()]
    for i in ids:
        alone = detect.detect_cascade(t.where(F.col("detector_id") == i)).collect()
        within = whole.where(F.col("detector_id") == i).collect()
        assert sorted(map(repr, alone)) == sorted(map(repr, within))


def test_cascade_findings_are_positive_quartile_findings(spark):
    t = read_table(spark, sample("sf0.01"), "traffic")
    cascade = detect.detect_cascade(t).select("detector_id", "starttime")
    positive = detect.detect_iqr(t).where(F.col("kind") == "POSITIVE").select("detector_id", "starttime")
    assert cascade.count() > 0
    assert cascade.exceptAll(positive).count() == 0
