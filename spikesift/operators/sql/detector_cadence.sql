-- Per detector: the most common positive time between consecutive readings (the shorter on a tie,
-- NULL when there is none) and the intervals that differ from it, repeated start times included.
WITH r AS (
    SELECT detector_id, starttime,
           lag(starttime) OVER (PARTITION BY detector_id ORDER BY starttime, loaded_at, count NULLS FIRST) AS prev
    FROM traffic
    WHERE detector_id IS NOT NULL AND starttime IS NOT NULL
), g AS (
    SELECT detector_id, date_diff('microsecond', prev, starttime) AS gap_us, count(*) AS n
    FROM r WHERE prev IS NOT NULL GROUP BY detector_id, gap_us
), t AS (
    SELECT detector_id, sum(n) AS n_intervals FROM g GROUP BY detector_id
), m AS (
    SELECT detector_id, gap_us, n,
           row_number() OVER (PARTITION BY detector_id ORDER BY n DESC, gap_us ASC) AS pos
    FROM g WHERE gap_us > 0
)
SELECT t.detector_id, m.gap_us AS usual_gap_us, t.n_intervals,
       t.n_intervals - coalesce(m.n, 0) AS n_off_cadence,
       (t.n_intervals - coalesce(m.n, 0))::DOUBLE / t.n_intervals AS off_share
FROM t LEFT JOIN m ON m.detector_id = t.detector_id AND m.pos = 1
