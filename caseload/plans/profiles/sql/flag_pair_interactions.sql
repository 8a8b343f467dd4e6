WITH features AS (
    SELECT column_name AS feature, row_number() OVER () AS feature_no
    FROM (DESCRIBE SELECT * EXCLUDE (patient_id, yr_treatment, program_type, main_prod) FROM patient_profiles)
), cells AS (
    SELECT * FROM patient_profiles UNPIVOT INCLUDE NULLS (
        x FOR feature IN (COLUMNS(* EXCLUDE (patient_id, yr_treatment, program_type, main_prod))))
), flags AS (
    SELECT patient_id, feature, feature_no, x::DOUBLE AS x FROM cells JOIN features USING (feature) WHERE feature_no > 5
), candidates AS (
    FROM flags
    UNION ALL
    SELECT a.patient_id, a.feature || '_&_' || b.feature, 100 * a.feature_no + b.feature_no, a.x * b.x
    FROM flags a JOIN flags b ON a.patient_id = b.patient_id AND a.feature_no < b.feature_no
), judged AS (
    SELECT *, bool_or(x IS DISTINCT FROM 0) OVER whole AND bool_or(x IS DISTINCT FROM 1) OVER whole AS varies
    FROM candidates WINDOW whole AS (PARTITION BY feature)
)
SELECT patient_id, (count(*) FILTER (varies))::INT AS n_columns,
    coalesce(list(feature ORDER BY feature_no) FILTER (varies AND x <> 0), []) AS active
FROM judged GROUP BY patient_id
