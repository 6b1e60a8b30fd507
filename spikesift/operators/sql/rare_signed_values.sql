-- Signed changes the signed-change detector treats as rare.
WITH pf AS (
  SELECT detector_id, starttime, count FROM (
    SELECT *, row_number() OVER (PARTITION BY detector_id, starttime ORDER BY loaded_at DESC, count DESC) AS rk
    FROM traffic WHERE count IS NOT NULL) WHERE rk = 1
), ch AS (
  SELECT detector_id, starttime, count::BIGINT - lag(count::BIGINT) OVER (PARTITION BY detector_id ORDER BY starttime) AS diff
  FROM pf
)
, f AS (SELECT detector_id, diff, count(*) AS n FROM ch WHERE diff IS NOT NULL GROUP BY 1, 2),
m AS (SELECT detector_id, min(n) AS least FROM f GROUP BY 1)
SELECT f.detector_id::VARCHAR AS detector_id, diff, n FROM f JOIN m USING (detector_id) WHERE n <= 1000 OR least > 1000
