-- Readings of detector 1 and of detectors 100 to 499.
SELECT * FROM traffic WHERE detector_id IN (1) OR detector_id BETWEEN 100 AND 499
