WITH features AS (
    SELECT column_name AS feature, row_number() OVER () AS feature_no
    FROM (DESCRIBE SELECT * EXCLUDE (patient_id, yr_treatment, program_type, main_prod) FROM patient_profiles)
), cells AS (
    SELECT * FROM patient_profiles UNPIVOT INCLUDE NULLS (
        x FOR feature IN (COLUMNS(* EXCLUDE (patient_id, yr_treatment, program_type, main_prod))))
), ranged AS (
    SELECT *, min(x::DOUBLE) OVER whole AS lo, max(x::DOUBLE) OVER whole AS hi FROM cells
    WINDOW whole AS (PARTITION BY feature)
)
SELECT patient_id, list((x - lo) / if(hi > lo, hi - lo, 1) ORDER BY feature_no) AS scaled
FROM ranged JOIN features USING (feature)
GROUP BY ALL
