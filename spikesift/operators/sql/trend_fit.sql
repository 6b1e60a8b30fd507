-- Least-squares line of index on value through the three previous counts.
WITH s AS (
  SELECT detector_id, starttime, count, loaded_at,
         lag(count, 1) OVER w AS p1, lag(count, 2) OVER w AS p2, lag(count, 3) OVER w AS p3,
         lag(starttime, 1) OVER w AS prev_time
  FROM traffic
  WINDOW w AS (PARTITION BY detector_id ORDER BY starttime, loaded_at, count NULLS FIRST)
), h AS (
  SELECT *, abs(count::BIGINT - p1::BIGINT) AS d, epoch_us(starttime) - epoch_us(prev_time) AS elapsed_us FROM s
)
, f AS (SELECT detector_id, starttime, p1, p2, p3, p1::DOUBLE AS a, p2::DOUBLE AS b, p3::DOUBLE AS c FROM h),
g AS (SELECT *, (a - b) * (a - b) + (b - c) * (b - c) + (a - c) * (a - c) AS dd FROM f)
SELECT detector_id, starttime, p1, p2, p3,
  CASE WHEN a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL THEN 3.0 * (c - a) / nullif(dd, 0)
       WHEN a IS NOT NULL AND b IS NOT NULL AND a <> b THEN 1.0 / (b - a)
       WHEN a IS NOT NULL AND c IS NOT NULL AND a <> c THEN 2.0 / (c - a)
       WHEN b IS NOT NULL AND c IS NOT NULL AND b <> c THEN 1.0 / (c - b) END AS slope,
  CASE WHEN a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL THEN 2.0 - (c - a) * (a + b + c) / nullif(dd, 0)
       WHEN a IS NOT NULL AND b IS NOT NULL AND a <> b THEN 1.0 - a / (b - a)
       WHEN a IS NOT NULL AND c IS NOT NULL AND a <> c THEN 1.0 - 2.0 * a / (c - a)
       WHEN b IS NOT NULL AND c IS NOT NULL AND b <> c THEN 2.0 - b / (c - b) END AS intercept,
  CASE WHEN a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL THEN 3.0 * (c - a) * (c - a) / nullif(2.0 * dd, 0)
       WHEN a IS NOT NULL AND b IS NOT NULL AND a <> b THEN 1.0
       WHEN a IS NOT NULL AND c IS NOT NULL AND a <> c THEN 1.0
       WHEN b IS NOT NULL AND c IS NOT NULL AND b <> c THEN 1.0 END AS r2
FROM g
