-- Readings projected to detector, start time and count.
SELECT detector_id, starttime, count FROM traffic
