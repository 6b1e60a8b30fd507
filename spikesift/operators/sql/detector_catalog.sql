-- Distinct detectors that have readings.
SELECT DISTINCT detector_id FROM traffic
