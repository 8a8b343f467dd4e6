WITH factors AS (
    SELECT patient_id, unnest([1, 2, 3, 4]) AS place,
        unnest(['AGE_NUM', 'SEX_BIN', 'INCOME_WAGE', 'INCOME_NONE']) AS name,
        unnest([age_num, sex_bin, income_wage, income_none])::DOUBLE AS x
    FROM patient_profiles
)
SELECT a.patient_id, a.name || '_' || if(a.place = b.place, 'POW2', b.name) AS term, a.x * b.x AS term_value
FROM factors a JOIN factors b ON a.patient_id = b.patient_id AND a.place <= b.place
QUALIFY bool_or(term_value IS DISTINCT FROM 0) OVER (PARTITION BY term)
    AND bool_or(term_value IS DISTINCT FROM 1) OVER (PARTITION BY term)
