WITH cells AS (
    SELECT * FROM (SELECT yr_treatment, COLUMNS('^cat_')::VARCHAR FROM treatments)
    UNPIVOT INCLUDE NULLS (col_value FOR column_name IN (COLUMNS(* EXCLUDE (yr_treatment))))
)
SELECT column_name, if(c.yr_treatment IS NULL, NULL, c.col_value) AS col_value,
    if(c.col_value IS NULL, NULL, c.yr_treatment) AS yr_treatment, count(*) AS n_rows
FROM cells c GROUP BY ALL
