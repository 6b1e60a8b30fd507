"""Ready-made jobs: each reads the stored tables of one folder and returns its result DataFrame.

A folder holds one Parquet table per name (traffic, burst_traffic, traffic_extract, sensor_points,
anomaly_points, detected_anomalies, run_ledger). Jobs that write (point stores, result stores,
CSV exports) put their output in a new folder under the session's shared working folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesift.functions.columns import trend_fit as trend_fit_columns
from spikesift.operators import series, stats
from spikesift.operators.filters import select_detectors as _select
from spikesift.plans import batch, detect, recall, reports, stuck
from spikesift.session import fresh_dir
from spikesift.sources import line_protocol, network, results
from spikesift.sources import points as pts
from spikesift.sources.readings import scan_readings as _scan
from spikesift.sources.tables import read_table, table_path
from spikesift.spec import EXTRACT, TRAFFIC
from spikesift.streaming import continuous


def _traffic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "traffic")


# -- sources ----------------------------------------------------------------------------------


def scan_readings(spark, root):
    return _scan(spark, table_path(root, "traffic"))


def select_detectors(spark, root, ids=(1,), id_range=(100, 499)):
    return _select(_traffic(spark, root), ids=ids, id_range=id_range)


def series_points(spark, root):
    return pts.series_points(_traffic(spark, root))


def flatten_points(spark, root, rejected=None):
    """Accepted points; the others go to the folder ``rejected``, by default a new one, with their reasons."""
    accepted, quarantine = pts.flatten_points(read_table(spark, root, "sensor_points"))
    quarantine.write.parquet(rejected or fresh_dir(spark, "rejected-points"))
    return accepted


def read_point_series(spark, root):
    return pts.read_point_series(read_table(spark, root, "anomaly_points"))


def migrate_to_point_store(spark, root, first_id=1, last_id=100):
    return pts.migrate_to_point_store(_traffic(spark, root), fresh_dir(spark, "points"), first_id, last_id)


def upsert_point_anomalies(spark, root):
    new = detect.detect_signed(_traffic(spark, root)).unionByName(
        detect.detect_signed_points(read_table(spark, root, "sensor_points"))
    )
    return pts.write_point_version(table_path(root, "anomaly_points"), new, fresh_dir(spark, "anomaly-points"))


def export_results_csv(spark, root):
    return results.export_results_csv(
        read_table(spark, root, "detected_anomalies"), read_table(spark, root, "run_ledger"), fresh_dir(spark, "csv")
    )


def reload_results_csv(spark, root):
    target = fresh_dir(spark, "csv")
    results.export_results_csv(read_table(spark, root, "detected_anomalies"), read_table(spark, root, "run_ledger"), target)
    return results.reload_results_csv(spark, f"{target}/{results.ANOMALIES}")


def export_line_protocol(spark, root):
    """The collector points as text that a time-series database imports."""
    return line_protocol.export_line_protocol(read_table(spark, root, "sensor_points"), fresh_dir(spark, "lines"), fresh_dir(spark, "rejected-points"))


# -- lags and per-row views ------------------------------------------------------------------


def previous_reading(spark, root):
    return series.previous_reading(_traffic(spark, root))


def unkeyed_previous_reading(spark, root):
    return series.previous_reading(read_table(spark, root, "traffic_extract"), EXTRACT)


def signed_diff(spark, root):
    return series.signed_diff(_traffic(spark, root))


def abs_diff(spark, root):
    return series.abs_diff(_traffic(spark, root))


def non_negative_diff(spark, root):
    return series.non_negative_diff(_traffic(spark, root))


def elapsed_time(spark, root):
    return series.elapsed(_traffic(spark, root))


def history_window(spark, root):
    return series.history_window(_traffic(spark, root))


def trend_fit(spark, root):
    rows = series.lag_series(_traffic(spark, root), TRAFFIC, depth=3).rows
    fit = trend_fit_columns("p1", "p2", "p3")
    return rows.select("detector_id", "starttime", "p1", "p2", "p3", fit["slope"].alias("slope"),
                       fit["intercept"].alias("intercept"), fit["r2"].alias("r2"))


def ordered_series(spark, root, detector=None):
    return series.ordered_series(_traffic(spark, root), detector=detector).select(
        "detector_id", "starttime", "count", "loaded_at", "seq"
    )


def gap_profile(spark, root):
    return stats.gap_profile(_traffic(spark, root))


def detector_cadence(spark, root):
    """Per detector, the usual time between readings and the share of intervals off it."""
    return stats.detector_cadence(_traffic(spark, root))


def outage_intervals(spark, root):
    return reports.outage_intervals(_traffic(spark, root))


# -- statistics --------------------------------------------------------------------------------


def detector_catalog(spark, root):
    return stats.detector_catalog(_traffic(spark, root))


def value_percentile(spark, root):
    return stats.value_percentile(_traffic(spark, root))


def abs_diff_percentile(spark, root):
    return stats.abs_diff_percentile(_traffic(spark, root))


def rank_percentile(spark, root):
    return stats.rank_percentile(_traffic(spark, root))


def value_fences(spark, root):
    return stats.value_fences(_traffic(spark, root))


def abs_diff_fences(spark, root):
    return stats.abs_diff_fences(_traffic(spark, root))


def signed_diff_fences(spark, root):
    return stats.signed_diff_fences(_traffic(spark, root))


def non_negative_diff_fences(spark, root):
    return stats.non_negative_diff_fences(_traffic(spark, root))


def diff_histogram(spark, root):
    return stats.diff_histogram(_traffic(spark, root))


def distinct_diffs(spark, root):
    return stats.distinct_diffs(_traffic(spark, root))


def abs_diff_frequency(spark, root):
    return stats.abs_diff_frequency(_traffic(spark, root))


def signed_diff_frequency(spark, root):
    return stats.signed_diff_frequency(_traffic(spark, root))


def rare_signed_values(spark, root):
    return stats.rare_signed_values(_traffic(spark, root))


def approx_abs_diff_fences(spark, root):
    d = series.abs_diff(_traffic(spark, root))
    return stats.approx_quartile_fences(d, ["detector_id"], "d")


def approx_signed_diff_fences(spark, root):
    rows = series.point_changes(_traffic(spark, root)).rows
    enough = rows.where(F.col("diff").isNotNull()).groupBy("detector_id").agg(F.count(F.lit(1)).alias("_n"))
    f = stats.approx_quartile_fences(rows, ["detector_id"], "diff")
    f = f.join(enough.where(F.col("_n") >= 2), "detector_id", "left_semi")
    return series.key_text(f, TRAFFIC).select(
        "detector_id", "q1", "q3", F.col("lower").alias("lower_threshold"), F.col("upper").alias("upper_threshold")
    )


def approx_distinct_diff_count(spark, root):
    return stats.approx_distinct_diff_count(_traffic(spark, root))


# -- detectors ---------------------------------------------------------------------------------


def rise_detection(spark, root):
    return detect.detect_rise(_traffic(spark, root))


def unkeyed_rise_detection(spark, root):
    return detect.detect_rise_single(read_table(spark, root, "traffic_extract"))


def iqr_labelled_detection(spark, root):
    return detect.detect_iqr(_traffic(spark, root))


def cascade_detection(spark, root):
    return detect.detect_cascade(_traffic(spark, root))


def all_sources_detection(spark, root):
    """The cascade over the whole network: readings, gates and collector points in one clean table."""
    sources = [_traffic(spark, root), read_table(spark, root, "burst_traffic")]
    store = results.ResultStore(spark, fresh_dir(spark, "network"))
    network.store_network(sources, read_table(spark, root, "sensor_points"), store, fresh_dir(spark, "rejected-points"))
    return detect.cascade_from(network.network_history(store)).drop("p1", "p2", "p3")


def relative_rarity_cascade(spark, root):
    return detect.detect_cascade_relative(_traffic(spark, root))


def calibrated_multiplier_cascade(spark, root):
    """The cascade with a fence multiplier per detector, for networks with some restless sensors."""
    return detect.detect_cascade_calibrated(_traffic(spark, root))


def trend_break_detection(spark, root, window=10):
    """Sudden changes against the trend of a longer window, also after flat stretches."""
    return detect.detect_trend_breaks(_traffic(spark, root), window)


def stuck_counter_runs(spark, root):
    """Stretches of an hour or more with one count: sensors to look after."""
    return stuck.stuck_counter_runs(_traffic(spark, root))


def spike_recall(spark, root):
    """How many known spikes each detector finds, to choose between them."""
    return recall.spike_recall(_traffic(spark, root))


def unusual_hours(spark, root):
    """Hours with far more or less traffic than usual: closures, events and failing sensors."""
    return reports.unusual_hours(_traffic(spark, root))


def anomaly_episodes(spark, root):
    return reports.anomaly_episodes(_traffic(spark, root))


def hourly_chart_series(spark, root):
    return reports.hourly_chart_series(_traffic(spark, root))


def approx_cascade_detection(spark, root):
    return detect.detect_cascade_approx(_traffic(spark, root))


def signed_change_detection(spark, root):
    return detect.detect_signed(_traffic(spark, root))


def point_signed_detection(spark, root):
    return detect.detect_signed_points(read_table(spark, root, "sensor_points"))


def upper_fence_exceedances(spark, root):
    return detect.upper_fence_exceedances(_traffic(spark, root))


def rare_exceedances(spark, root):
    return detect.rare_exceedances(_traffic(spark, root))


def signed_fence_exceedances(spark, root):
    return detect.signed_fence_exceedances(_traffic(spark, root))


# -- reports -------------------------------------------------------------------------------------


def cascade_funnel(spark, root):
    return reports.cascade_funnel(_traffic(spark, root))


def cascade_parameter_sweep(spark, root):
    return reports.cascade_parameter_sweep(_traffic(spark, root))


def detector_agreement(spark, root):
    return reports.detector_agreement(_traffic(spark, root))


def daily_anomaly_counts(spark, root):
    return reports.daily_anomaly_counts(detect.detect_cascade(_traffic(spark, root)))


def top_anomalous_detectors(spark, root):
    return reports.top_anomalous_detectors(detect.detect_cascade(_traffic(spark, root)))


def readings_quality_report(spark, root):
    return reports.readings_quality_report(_traffic(spark, root))


def duplicate_readings(spark, root):
    return reports.duplicate_readings(_traffic(spark, root))


def dedupe_readings(spark, root):
    return reports.dedupe_readings(_traffic(spark, root))


def cascade_alert_messages(spark, root):
    return reports.cascade_alert_messages(detect.detect_cascade(_traffic(spark, root)))


def iqr_alert_messages(spark, root):
    return reports.iqr_alert_messages(detect.detect_iqr(_traffic(spark, root)))


def rise_alert_messages(spark, root):
    keyed = detect.detect_rise(_traffic(spark, root))
    unkeyed = detect.detect_rise_single(read_table(spark, root, "traffic_extract"))
    return reports.rise_alert_messages(keyed, unkeyed)


def anomaly_report(spark, root, below_id=101):
    return reports.anomaly_report(read_table(spark, root, "detected_anomalies"), below_id)


def duration_summary(spark, root, below_id=101):
    return reports.duration_summary(read_table(spark, root, "run_ledger"), below_id)


def stored_vs_fresh_anomalies(spark, root):
    return reports.stored_vs_fresh_anomalies(_traffic(spark, root), read_table(spark, root, "detected_anomalies"))


def ledger_detector_status(spark, root):
    return reports.ledger_detector_status(read_table(spark, root, "run_ledger"), _traffic(spark, root))


# -- runs over a result store --------------------------------------------------------------------


def open_store(spark: SparkSession, root: str) -> results.ResultStore:
    """A new result store under the shared folder, started from the folder's stored tables."""
    return results.ResultStore.initialize(
        spark, fresh_dir(spark, "store"), read_table(spark, root, "detected_anomalies"), read_table(spark, root, "run_ledger")
    )


def pending_detectors(spark, root):
    return batch.pending_detectors(_traffic(spark, root), read_table(spark, root, "run_ledger"))


def next_batch(spark, root, limit=300):
    return batch.next_batch(batch.pending_detectors(_traffic(spark, root), read_table(spark, root, "run_ledger")), limit)


def append_detected_anomalies(spark, root):
    return batch.append_detected_anomalies(_traffic(spark, root), open_store(spark, root))


def cascade_batch_run(spark, root, limit=300):
    return batch.run_batch(_traffic(spark, root), open_store(spark, root), limit).findings


def run_all_batches(spark, root, limit=300):
    return batch.run_all_batches(_traffic(spark, root), open_store(spark, root), limit)


def refresh_changed_detectors(spark, root):
    return batch.refresh_changed_detectors(_traffic(spark, root), open_store(spark, root))


def merge_detected_anomalies(spark, root):
    return batch.merge_detected_anomalies(_traffic(spark, root), open_store(spark, root))


# -- streams ---------------------------------------------------------------------------------------


def stream_point_ingest(spark, root):
    return continuous.stream_point_ingest(spark, root, fresh_dir(spark, "stream-points"))


def compact_point_store(spark, root):
    """Ingests the collector points and folds the store's batch segments into one version."""
    return continuous.compact_point_store(spark, root, fresh_dir(spark, "stream-points"))


def stream_rise_detection(spark, root):
    return continuous.stream_rise_detection(spark, root, fresh_dir(spark, "stream-rise"))


def stream_gap_alerts(spark, root):
    return continuous.stream_gap_alerts(spark, root, fresh_dir(spark, "stream-gaps"))


def stream_cascade_detection(spark, root):
    return continuous.stream_cascade_detection(spark, root, fresh_dir(spark, "stream-cascade"))


def stream_signed_detection_upsert(spark, root):
    return continuous.stream_signed_detection_upsert(spark, root, fresh_dir(spark, "stream-signed"))
