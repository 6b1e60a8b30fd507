-- Point store of detectors 1 to 100: one point per detector and time, the last write winning.
SELECT 'traffic' AS measurement, detector_id::VARCHAR AS detector_id, starttime AS time, count::BIGINT AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY detector_id, starttime ORDER BY loaded_at DESC, count DESC) AS rk
  FROM traffic WHERE count IS NOT NULL AND detector_id BETWEEN 1 AND 100) WHERE rk = 1
