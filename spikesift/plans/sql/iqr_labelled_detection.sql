-- Absolute changes above the upper fence (POSITIVE) or at or below the lower one (NEGATIVE).
WITH s AS (
  SELECT detector_id, starttime, count, loaded_at,
         lag(count, 1) OVER w AS p1, lag(count, 2) OVER w AS p2, lag(count, 3) OVER w AS p3,
         lag(starttime, 1) OVER w AS prev_time
  FROM traffic
  WINDOW w AS (PARTITION BY detector_id ORDER BY starttime, loaded_at, count NULLS FIRST)
), h AS (
  SELECT *, abs(count::BIGINT - p1::BIGINT) AS d, epoch_us(starttime) - epoch_us(prev_time) AS elapsed_us FROM s
)
, q AS (SELECT detector_id, round_even(quantile_cont(d, 0.25), 0)::INT AS q1, round_even(quantile_cont(d, 0.75), 0)::INT AS q3
      FROM h WHERE d IS NOT NULL GROUP BY 1),
fr AS (SELECT detector_id, d, count(*) AS n FROM h WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT h.detector_id, h.starttime, h.d AS diff,
       CASE WHEN h.d > q3 + 1.5 * (q3 - q1) THEN 'POSITIVE' ELSE 'NEGATIVE' END AS kind
FROM h JOIN q USING (detector_id)
WHERE h.d > q3 + 1.5 * (q3 - q1) OR h.d <= q1 - 1.5 * (q3 - q1)
