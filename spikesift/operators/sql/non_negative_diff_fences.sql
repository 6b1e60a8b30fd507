-- Nearest-rank fences on the point form's signed changes after falls are dropped.
WITH pf AS (
  SELECT detector_id, starttime, count FROM (
    SELECT *, row_number() OVER (PARTITION BY detector_id, starttime ORDER BY loaded_at DESC, count DESC) AS rk
    FROM traffic WHERE count IS NOT NULL) WHERE rk = 1
), ch AS (
  SELECT detector_id, starttime, count::BIGINT - lag(count::BIGINT) OVER (PARTITION BY detector_id ORDER BY starttime) AS diff
  FROM pf
)
, r AS (SELECT detector_id, diff, row_number() OVER (PARTITION BY detector_id ORDER BY diff) AS rk,
             count(*) OVER (PARTITION BY detector_id) AS n FROM ch WHERE diff >= 0),
q AS (SELECT detector_id, max(CASE WHEN rk = floor(n * 0.25 + 0.5) THEN diff END) AS q1,
                          max(CASE WHEN rk = floor(n * 0.75 + 0.5) THEN diff END) AS q3 FROM r GROUP BY 1),
ids AS (SELECT DISTINCT detector_id FROM pf),
fq AS (SELECT ids.detector_id, q1, q3, q1 - 1.5 * (q3 - q1)::DOUBLE AS lower_threshold, q3 + 1.5 * (q3 - q1)::DOUBLE AS upper_threshold
       FROM ids LEFT JOIN q USING (detector_id))
SELECT detector_id::VARCHAR AS detector_id, lower_threshold, upper_threshold FROM fq
