WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM treatments)
    UNPIVOT INCLUDE NULLS (col_value FOR column_name IN (COLUMNS(*)))
), types AS (SELECT column_name, column_type FROM (DESCRIBE treatments)
), counts AS (
    SELECT column_name,
        count(*) FILTER (col_value IS NULL OR column_type = 'DOUBLE' AND col_value LIKE '%nan') AS n_missing,
        count(*) - n_missing AS n_filled,
        CASE WHEN column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
             THEN count(*) FILTER (try_cast(col_value AS DOUBLE) < 0) > 0 END AS has_negative
    FROM cells JOIN types USING (column_name)
    GROUP BY column_name, column_type
)
SELECT column_name, n_missing, n_filled, n_missing > 0 AS any_missing, n_filled = 0 AS all_missing, has_negative,
    row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS missing_rank
FROM counts
