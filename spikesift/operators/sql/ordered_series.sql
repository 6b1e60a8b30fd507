-- Every reading in time order across detectors, numbered.
SELECT detector_id, starttime, count, loaded_at,
       row_number() OVER (ORDER BY starttime, detector_id, loaded_at, count NULLS FIRST) AS seq FROM traffic
