-- Detectors above the ledger's highest booked id.
SELECT DISTINCT detector_id FROM traffic
WHERE (SELECT max(checked_detector_id) FROM run_ledger) IS NULL OR detector_id > (SELECT max(checked_detector_id) FROM run_ledger)
