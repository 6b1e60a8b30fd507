-- Stored against fresh cascade findings for detectors in both.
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
, ids AS (SELECT DISTINCT detector_id FROM traffic INTERSECT SELECT DISTINCT checked_detector_id FROM detected_anomalies),
st AS (SELECT checked_detector_id AS detector_id, measurement_start_time AS starttime, max(traffic_difference)::BIGINT AS stored_diff
       FROM detected_anomalies WHERE checked_detector_id IN (SELECT * FROM ids) GROUP BY 1, 2),
fr2 AS (SELECT detector_id, starttime, max(diff) AS fresh_diff FROM cascade WHERE detector_id IN (SELECT * FROM ids) GROUP BY 1, 2)
SELECT coalesce(st.detector_id, fr2.detector_id) AS detector_id, coalesce(st.starttime, fr2.starttime) AS starttime,
       CASE WHEN stored_diff IS NOT NULL AND fresh_diff IS NOT NULL THEN 'both' WHEN stored_diff IS NOT NULL THEN 'stored_only' ELSE 'fresh_only' END AS status,
       stored_diff, fresh_diff
FROM st FULL JOIN fr2 ON st.detector_id = fr2.detector_id AND st.starttime = fr2.starttime
