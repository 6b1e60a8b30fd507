-- Detector and start time pairs held by more than one reading.
SELECT detector_id, starttime, count(*) AS n_rows,
       count(DISTINCT (count, loaded_at)) AS n_distinct_rows, min(count) AS min_count, max(count) AS max_count,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM traffic GROUP BY 1, 2 HAVING count(*) > 1
