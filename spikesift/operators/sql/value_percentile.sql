-- Interpolated percentiles of raw counts, rounded half to even.
WITH ids AS (SELECT DISTINCT detector_id FROM traffic),
q AS (SELECT detector_id, round_even(quantile_cont(count, 0.25), 0)::INT AS q25, round_even(quantile_cont(count, 0.5), 0)::INT AS q50,
             round_even(quantile_cont(count, 0.75), 0)::INT AS q75 FROM traffic WHERE count IS NOT NULL GROUP BY 1)
SELECT detector_id, 0.25::DOUBLE AS p, q25 AS value FROM ids LEFT JOIN q USING (detector_id)
UNION ALL SELECT detector_id, 0.5::DOUBLE, q50 FROM ids LEFT JOIN q USING (detector_id)
UNION ALL SELECT detector_id, 0.75::DOUBLE, q75 FROM ids LEFT JOIN q USING (detector_id)
