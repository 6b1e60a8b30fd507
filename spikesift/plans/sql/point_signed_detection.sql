-- The signed-change detector on raw collector points keyed by the detector tag text.
WITH acc AS (
  SELECT time, tags['detector_id'] AS detector_id, fields.count AS count, received_at FROM sensor_points
  WHERE measurement = 'traffic' AND tags['detector_id'] IS NOT NULL AND fields.count IS NOT NULL
), pf AS (
  SELECT detector_id, time AS starttime, count FROM (
    SELECT *, row_number() OVER (PARTITION BY detector_id, time ORDER BY received_at DESC, count DESC) AS rk FROM acc) WHERE rk = 1
), ch AS (
  SELECT detector_id, starttime, count - lag(count) OVER (PARTITION BY detector_id ORDER BY starttime) AS diff FROM pf
)
, r AS (SELECT detector_id, diff, row_number() OVER (PARTITION BY detector_id ORDER BY diff) AS rk,
             count(*) OVER (PARTITION BY detector_id) AS n FROM ch WHERE diff IS NOT NULL),
q AS (SELECT detector_id, max(CASE WHEN rk = floor(n * 0.25 + 0.5) THEN diff END) AS q1,
                          max(CASE WHEN rk = floor(n * 0.75 + 0.5) THEN diff END) AS q3 FROM r GROUP BY 1),
fq AS (SELECT detector_id, q1 - 1.5 * (q3 - q1)::DOUBLE AS lower_threshold, q3 + 1.5 * (q3 - q1)::DOUBLE AS upper_threshold
       FROM q WHERE q1 IS NOT NULL AND q3 IS NOT NULL),
fr AS (SELECT detector_id, diff, count(*) AS n FROM ch WHERE diff IS NOT NULL GROUP BY 1, 2),
rare AS (SELECT fr.detector_id, diff FROM fr JOIN (SELECT detector_id, min(n) AS least FROM fr GROUP BY 1) m USING (detector_id)
         WHERE n <= 1000 OR least > 1000),
outside AS (SELECT ch.detector_id, ch.starttime, ch.diff, lower_threshold, upper_threshold FROM ch JOIN fq USING (detector_id)
            WHERE ch.diff < lower_threshold OR ch.diff > upper_threshold)
SELECT o.starttime AS time, o.detector_id, o.diff FROM outside o SEMI JOIN rare USING (detector_id, diff)
