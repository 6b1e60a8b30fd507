-- Distinct signed changes of the point form.
WITH pf AS (
  SELECT detector_id, starttime, count FROM (
    SELECT *, row_number() OVER (PARTITION BY detector_id, starttime ORDER BY loaded_at DESC, count DESC) AS rk
    FROM traffic WHERE count IS NOT NULL) WHERE rk = 1
), ch AS (
  SELECT detector_id, starttime, count::BIGINT - lag(count::BIGINT) OVER (PARTITION BY detector_id ORDER BY starttime) AS diff
  FROM pf
)
SELECT DISTINCT detector_id::VARCHAR AS detector_id, diff FROM ch WHERE diff IS NOT NULL
