-- Tukey fences on raw counts from rounded quartiles.
WITH ids AS (SELECT DISTINCT detector_id FROM traffic),
q AS (SELECT detector_id, round_even(quantile_cont(count, 0.25), 0)::INT AS q1, round_even(quantile_cont(count, 0.75), 0)::INT AS q3
      FROM traffic WHERE count IS NOT NULL GROUP BY 1)
SELECT ids.detector_id, q1, q3, q1 - 1.5 * (q3 - q1)::DOUBLE AS lower, q3 + 1.5 * (q3 - q1)::DOUBLE AS upper
FROM ids LEFT JOIN q USING (detector_id)
