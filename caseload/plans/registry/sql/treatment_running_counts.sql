SELECT treatment_id,
    if(patient_id IS NULL, NULL, row_number() OVER (
        PARTITION BY patient_id ORDER BY dt_start_treat NULLS LAST, treatment_id)) AS patient_count,
    if(patient_id IS NULL OR yr_treatment IS NULL, NULL, row_number() OVER (
        PARTITION BY patient_id, yr_treatment ORDER BY dt_start_treat NULLS LAST, treatment_id)) AS patient_year_count,
    if(center_id IS NULL, NULL, row_number() OVER (
        PARTITION BY center_id ORDER BY dt_start_treat NULLS LAST, treatment_id)) AS center_count
FROM treatments
