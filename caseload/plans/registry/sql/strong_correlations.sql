WITH cells AS (
    SELECT * FROM (SELECT treatment_id, COLUMNS('^num_age|^ord_|^bin_')::DOUBLE FROM treatments)
    UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE (treatment_id))))
    WHERE isfinite(x)
)
SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_rows, corr(a.x, b.x) AS r
FROM cells a JOIN cells b ON a.treatment_id = b.treatment_id AND a.name < b.name
GROUP BY ALL
HAVING abs(r) > 0.3 AND abs(r) < 1 - 1e-9
