WITH cells AS (
    SELECT * FROM (SELECT COLUMNS('^bin_')::VARCHAR FROM treatments)
    UNPIVOT INCLUDE NULLS (col_value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) FILTER (col_value = '0') AS n_zero, count(*) FILTER (col_value = '1') AS n_one,
    CASE count(*) WHEN n_zero THEN 'all_0' WHEN n_one THEN 'all_1' ELSE 'kept' END AS verdict
FROM cells GROUP BY column_name
