WITH scopes AS (
    UNPIVOT (
        SELECT treatment_id, patient_id, dt_start_treat, '' AS first_visit, yr_treatment::VARCHAR AS year_first_visit,
            center_id::VARCHAR AS center_new, program_code AS program_new
        FROM treatments WHERE patient_id IS NOT NULL AND dt_start_treat IS NOT NULL
    ) ON first_visit, year_first_visit, center_new, program_new INTO NAME dataset_name VALUE scope
)
SELECT dataset_name, treatment_id, patient_id, dt_start_treat FROM scopes
QUALIFY row_number() OVER (PARTITION BY dataset_name, patient_id, scope ORDER BY dt_start_treat, treatment_id) = 1
UNION ALL
SELECT 'no_id', treatment_id, patient_id, dt_start_treat FROM treatments WHERE patient_id IS NULL
