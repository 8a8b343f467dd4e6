WITH registry AS (
    SELECT regexp_replace(column_name, '^(num|ord)_(.*)$', '\2_\1') AS column_name, column_type AS l
    FROM (DESCRIBE treatments)
), profiles AS (
    SELECT column_name, column_type AS r FROM (DESCRIBE patient_profiles)
), joined AS (
    SELECT *, MAP {'BIGINT': 'bigint', 'INTEGER': 'int', 'DOUBLE': 'double', 'VARCHAR': 'string',
                   'DATE': 'date', 'TIMESTAMP': 'timestamp_ntz'} AS in_spark
    FROM registry FULL JOIN profiles USING (column_name)
)
SELECT column_name, CASE WHEN l IS NULL THEN 'right' WHEN r IS NULL THEN 'left' ELSE 'both' END AS presence,
    in_spark[l] AS left_type, in_spark[r] AS right_type, l = r AS same_type
FROM joined
