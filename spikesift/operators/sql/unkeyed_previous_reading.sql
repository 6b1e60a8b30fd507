-- The previous count of the single unkeyed series.
SELECT starttime, count, lag(count) OVER (ORDER BY starttime, count NULLS FIRST) AS prev_count FROM traffic_extract
