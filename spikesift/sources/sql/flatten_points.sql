-- Accepted collector points, one per detector tag and time, the latest arrival winning.
WITH acc AS (
  SELECT time, tags['detector_id'] AS detector_id, fields.count AS count, received_at FROM sensor_points
  WHERE measurement = 'traffic' AND tags['detector_id'] IS NOT NULL AND fields.count IS NOT NULL
)
SELECT time, detector_id, count, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY detector_id, time ORDER BY received_at DESC, count DESC) AS rk FROM acc) WHERE rk = 1
