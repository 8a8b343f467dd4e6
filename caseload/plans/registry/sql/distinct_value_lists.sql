WITH cells AS (
    SELECT * FROM (SELECT COLUMNS('^cat_|^program_code$')::VARCHAR FROM treatments)
    UNPIVOT INCLUDE NULLS (col_value FOR column_name IN (COLUMNS(*)))
)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY col_value) AS value_no
FROM (SELECT DISTINCT column_name, coalesce(col_value, 'N/A') AS col_value FROM cells)
