WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM treatments)
    UNPIVOT INCLUDE NULLS (col_value FOR column_name IN (COLUMNS(*)))
), junk AS (
    SELECT column_name,
        count(*) FILTER (NOT regexp_full_match(col_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')) AS n
    FROM cells GROUP BY ALL
)
SELECT column_name,
    CASE WHEN column_type IN ('DATE', 'TIMESTAMP') THEN 'date' WHEN column_type <> 'VARCHAR' THEN 'number'
         WHEN n = 0 THEN 'numeric_text' ELSE 'text' END AS kind,
    CASE WHEN column_type = 'VARCHAR' THEN n END AS n_not_numeric
FROM junk JOIN (DESCRIBE treatments) USING (column_name)
