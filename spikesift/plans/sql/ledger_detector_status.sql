-- Per booked detector: runs, last duration and staleness.
WITH b AS (SELECT * FROM run_ledger WHERE checked_detector_id IS NOT NULL),
per AS (SELECT checked_detector_id AS detector_id, count(*) AS n_runs, min(insert_dt) AS first_run, max(insert_dt) AS last_run FROM b GROUP BY 1),
ld AS (SELECT b.checked_detector_id AS detector_id, max(duration_in_seconds) AS last_duration FROM b JOIN per ON b.checked_detector_id = per.detector_id AND b.insert_dt = per.last_run GROUP BY 1),
imp AS (SELECT detector_id, max(loaded_at) AS last_loaded FROM traffic GROUP BY 1)
SELECT per.detector_id, n_runs, first_run, last_run, last_duration, imp.last_loaded IS NOT NULL AS has_readings,
       coalesce(imp.last_loaded > last_run, FALSE) AS stale
FROM per JOIN ld USING (detector_id) LEFT JOIN imp USING (detector_id)
