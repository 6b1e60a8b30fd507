-- The cascade over readings, gates and collector points, one reading per detector and start time.
WITH every AS (
  SELECT detector_id, starttime, count, loaded_at FROM traffic
  UNION ALL SELECT detector_id, starttime, count, loaded_at FROM burst_traffic
  UNION ALL
  SELECT try_cast(trim(tags['detector_id'], ' ') AS BIGINT), time, try_cast(fields.count AS SMALLINT), received_at
  FROM sensor_points
  WHERE measurement = 'traffic' AND regexp_full_match(trim(tags['detector_id'], ' '), '[0-9]+')
    AND try_cast(trim(tags['detector_id'], ' ') AS BIGINT) IS NOT NULL AND try_cast(fields.count AS SMALLINT) IS NOT NULL
), readings AS (
  SELECT * FROM every
  QUALIFY row_number() OVER (PARTITION BY detector_id, starttime ORDER BY loaded_at DESC, count DESC NULLS LAST) = 1
), s AS (
  SELECT detector_id, starttime, count, loaded_at,
         lag(count, 1) OVER w AS p1, lag(count, 2) OVER w AS p2, lag(count, 3) OVER w AS p3,
         lag(starttime, 1) OVER w AS prev_time
  FROM readings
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
SELECT detector_id, starttime, diff, r2, potential, gap_us FROM cascade
