-- Rows surviving each stage of the cascade, per detector.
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
, cas AS (
  SELECT h.detector_id, h.starttime, h.d AS diff,
         3.0 * (p3::DOUBLE - p1) * (p3::DOUBLE - p1) / nullif(2.0 * ((p1::DOUBLE - p2) * (p1::DOUBLE - p2) + (p2::DOUBLE - p3) * (p2::DOUBLE - p3) + (p1::DOUBLE - p3) * (p1::DOUBLE - p3)), 0) AS r2,
         CASE WHEN elapsed_us >= 180000000 THEN TRUE END AS potential,
         CASE WHEN elapsed_us >= 180000000 THEN elapsed_us END AS gap_us, p1, p2, p3
  FROM h JOIN q USING (detector_id) JOIN fr USING (detector_id, d)
  WHERE h.d > q.q3 + 1.5 * (q.q3 - q.q1) AND fr.n < 100
), cascade AS (SELECT * FROM cas WHERE r2 < 0.8999999761581421)
, stage AS (
  SELECT h.detector_id, count(*) AS n_above, count(*) FILTER (WHERE fr.n < 100) AS n_rare
  FROM h JOIN q USING (detector_id) JOIN fr USING (detector_id, d) WHERE h.d > q3 + 1.5 * (q3 - q1) GROUP BY 1
), rep AS (SELECT detector_id, count(*) AS n_reported, count(*) FILTER (WHERE potential) AS n_potential FROM cascade GROUP BY 1),
base AS (SELECT detector_id, count(*) AS n_rows, count(d) AS n_changes FROM h GROUP BY 1)
SELECT base.detector_id, n_rows, n_changes, q1, q3, q3 + 1.5 * (q3 - q1)::DOUBLE AS upper,
       coalesce(n_above, 0) AS n_above, coalesce(n_rare, 0) AS n_rare, coalesce(n_reported, 0) AS n_reported,
       coalesce(n_potential, 0) AS n_potential
FROM base LEFT JOIN q USING (detector_id) LEFT JOIN stage USING (detector_id) LEFT JOIN rep USING (detector_id)
