WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM treatments)
    UNPIVOT INCLUDE NULLS (col_value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS n_categories
FROM (SELECT DISTINCT * FROM cells) JOIN (DESCRIBE treatments) USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY ALL
