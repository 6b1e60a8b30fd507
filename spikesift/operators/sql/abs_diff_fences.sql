-- Tukey fences on absolute changes from rounded quartiles.
WITH s AS (
  SELECT detector_id, starttime, count, loaded_at,
         lag(count, 1) OVER w AS p1, lag(count, 2) OVER w AS p2, lag(count, 3) OVER w AS p3,
         lag(starttime, 1) OVER w AS prev_time
  FROM traffic
  WINDOW w AS (PARTITION BY detector_id ORDER BY starttime, loaded_at, count NULLS FIRST)
), h AS (
  SELECT *, abs(count::BIGINT - p1::BIGINT) AS d, epoch_us(starttime) - epoch_us(prev_time) AS elapsed_us FROM s
)
, ids AS (SELECT DISTINCT detector_id FROM traffic),
q AS (SELECT detector_id, round_even(quantile_cont(d, 0.25), 0)::INT AS q1, round_even(quantile_cont(d, 0.75), 0)::INT AS q3
      FROM h WHERE d IS NOT NULL GROUP BY 1)
SELECT ids.detector_id, q1, q3, q1 - 1.5 * (q3 - q1)::DOUBLE AS lower, q3 + 1.5 * (q3 - q1)::DOUBLE AS upper
FROM ids LEFT JOIN q USING (detector_id)
