-- Rises of more than 5 in the single unkeyed series.
WITH s AS (SELECT starttime, count, lag(count) OVER (ORDER BY starttime, count NULLS FIRST) AS p1 FROM traffic_extract)
SELECT starttime, count::BIGINT - p1::BIGINT AS diff FROM s WHERE count::BIGINT - p1::BIGINT > 5
