WITH last_forms AS (
    SELECT * FROM treatments WHERE patient_id IS NOT NULL
    QUALIFY treatment_id = max(treatment_id) OVER (PARTITION BY patient_id)
)
SELECT patient_id,
    CASE WHEN f.patient_id IS NULL THEN 'right' WHEN p.patient_id IS NULL THEN 'left' ELSE 'both' END AS presence,
    treatment_id, center_id, cat_main_prod, main_prod, age_num, count_prods_num
FROM last_forms f FULL JOIN patient_profiles p USING (patient_id)
