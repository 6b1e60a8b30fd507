-- Data quality profile of each detector's readings.
WITH s AS (
  SELECT detector_id, starttime, count, loaded_at,
         lag(count, 1) OVER w AS p1, lag(count, 2) OVER w AS p2, lag(count, 3) OVER w AS p3,
         lag(starttime, 1) OVER w AS prev_time
  FROM traffic
  WINDOW w AS (PARTITION BY detector_id ORDER BY starttime, loaded_at, count NULLS FIRST)
), h AS (
  SELECT *, abs(count::BIGINT - p1::BIGINT) AS d, epoch_us(starttime) - epoch_us(prev_time) AS elapsed_us FROM s
)
, g AS (SELECT detector_id, count(*) FILTER (WHERE elapsed_us >= 180000000) AS n_gaps FROM h GROUP BY 1)
SELECT t.detector_id, count(*) AS n_rows, count(*) FILTER (WHERE count IS NULL) AS n_null, count(*) FILTER (WHERE count < 0) AS n_negative,
       count(*) FILTER (WHERE count = 32767) AS n_saturated, count(*) - count(DISTINCT starttime) AS n_repeated, any_value(g.n_gaps) AS n_gaps,
       min(starttime) AS first_time, max(starttime) AS last_time, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM traffic t JOIN g USING (detector_id) GROUP BY t.detector_id
