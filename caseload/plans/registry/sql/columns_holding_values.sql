WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM treatments)
    UNPIVOT INCLUDE NULLS (col_value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, replace(col_value, '.0', '') AS searched, count(*) AS n_rows
FROM cells JOIN (DESCRIBE treatments) USING (column_name)
WHERE if(column_type = 'VARCHAR', col_value IN ('Inconnu', 'N/A'), try_cast(col_value AS DOUBLE) IN (-1, 99))
GROUP BY ALL
