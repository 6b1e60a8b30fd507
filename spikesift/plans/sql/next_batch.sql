-- The 300 lowest pending detectors with their position.
WITH p AS (SELECT DISTINCT detector_id FROM traffic
  WHERE (SELECT max(checked_detector_id) FROM run_ledger) IS NULL OR detector_id > (SELECT max(checked_detector_id) FROM run_ledger))
SELECT detector_id, row_number() OVER (ORDER BY detector_id)::INT AS position FROM p QUALIFY position <= 300
