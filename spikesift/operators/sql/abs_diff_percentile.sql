-- Interpolated percentiles of absolute changes, rounded half to even.
WITH s AS (
  SELECT detector_id, starttime, count, loaded_at, lag(count, 1) OVER w AS p1
  FROM traffic
  WINDOW w AS (PARTITION BY detector_id ORDER BY starttime, loaded_at, count NULLS FIRST)
), h AS (SELECT *, abs(count::BIGINT - p1::BIGINT) AS d FROM s)
, ids AS (SELECT DISTINCT detector_id FROM traffic),
q AS (SELECT detector_id, round_even(quantile_cont(d, 0.25), 0)::INT AS q25, round_even(quantile_cont(d, 0.75), 0)::INT AS q75
      FROM h WHERE d IS NOT NULL GROUP BY 1)
SELECT detector_id, 0.25::DOUBLE AS p, q25 AS value FROM ids LEFT JOIN q USING (detector_id)
UNION ALL SELECT detector_id, 0.75::DOUBLE, q75 FROM ids LEFT JOIN q USING (detector_id)
