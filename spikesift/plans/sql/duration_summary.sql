-- Totals of the run ledger.
SELECT count(*) FILTER (WHERE checked_detector_id < 101) AS detector_rows,
       count(duration_in_seconds) FILTER (WHERE checked_detector_id < 101) AS timed_rows,
       sum(duration_in_seconds::DOUBLE) FILTER (WHERE checked_detector_id < 101) AS detector_seconds,
       sum(duration_in_seconds::DOUBLE) FILTER (WHERE checked_detector_id < 101) / nullif(count(duration_in_seconds) FILTER (WHERE checked_detector_id < 101), 0) AS mean_seconds,
       count(*) FILTER (WHERE is_total_duration) AS total_rows,
       sum(duration_in_seconds::DOUBLE) FILTER (WHERE is_total_duration) AS total_seconds
FROM run_ledger
