-- Stored anomaly points, series by series.
SELECT time, detector_id, diff FROM anomaly_points ORDER BY detector_id, time
