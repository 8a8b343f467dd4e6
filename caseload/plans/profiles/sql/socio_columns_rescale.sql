WITH features AS (
    SELECT column_name AS feature, row_number() OVER () AS feature_no
    FROM (DESCRIBE SELECT * EXCLUDE (patient_id, yr_treatment, program_type, main_prod) FROM patient_profiles)
), cells AS (
    SELECT * FROM patient_profiles UNPIVOT INCLUDE NULLS (
        x FOR feature IN (COLUMNS(* EXCLUDE (patient_id, yr_treatment, program_type, main_prod))))
), means AS (
    SELECT main_prod, feature, avg(x) AS mean, min(avg(x)) OVER whole AS lo, max(avg(x)) OVER whole AS hi
    FROM cells WHERE main_prod IS NOT NULL
    GROUP BY main_prod, feature
    WINDOW whole AS (PARTITION BY feature)
)
SELECT main_prod, feature, coalesce([19, 20, 18, 16, 17][feature_no], feature_no - 5)::INT AS column_no,
    if(column_no > 18, mean, (mean - lo) / if(hi > lo, hi - lo, 1)) AS figure
FROM means JOIN features USING (feature)
