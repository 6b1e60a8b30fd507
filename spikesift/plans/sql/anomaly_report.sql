-- Stored findings below detector 101, ordered.
SELECT * FROM detected_anomalies WHERE checked_detector_id < 101 ORDER BY checked_detector_id, measurement_start_time, insert_dt
