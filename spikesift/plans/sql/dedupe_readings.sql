-- One reading per detector and start time: the latest import, then the larger count (NULL lowest).
SELECT detector_id, starttime, count, loaded_at, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY detector_id, starttime ORDER BY loaded_at DESC, count DESC NULLS LAST) AS rk,
         count(*) OVER (PARTITION BY detector_id, starttime) AS n_rows
  FROM traffic) WHERE rk = 1
