-- Cascade result sizes over the parameter grid.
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
fr AS (SELECT detector_id, d, count(*) AS n FROM h WHERE d IS NOT NULL GROUP BY 1, 2),
c AS (SELECT h.*, q1, q3, fr.n,
        3.0 * (p3::DOUBLE - p1) * (p3::DOUBLE - p1) / nullif(2.0 * ((p1::DOUBLE - p2) * (p1::DOUBLE - p2) + (p2::DOUBLE - p3) * (p2::DOUBLE - p3) + (p1::DOUBLE - p3) * (p1::DOUBLE - p3)), 0) AS r2
      FROM h JOIN q USING (detector_id) JOIN fr USING (detector_id, d)),
grid AS (SELECT * FROM (VALUES (0.25), (1.5), (3.0)) a(k), (VALUES (5), (100)) b(max_frequency),
         (VALUES (0.5::FLOAT::DOUBLE), (0.9::FLOAT::DOUBLE)) c2(r2_threshold), (VALUES (180), (1800)) d2(max_gap_s))
SELECT k::DOUBLE AS k, max_frequency, r2_threshold, max_gap_s,
       count(c.d) AS n_reported, count(c.d) FILTER (WHERE c.elapsed_us >= max_gap_s * 1000000) AS n_potential
FROM grid LEFT JOIN c ON c.d > c.q3 + k * (c.q3 - c.q1) AND c.n < max_frequency AND c.r2 < r2_threshold
GROUP BY 1, 2, 3, 4
