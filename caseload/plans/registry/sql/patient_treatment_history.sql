SELECT treatment_id, patient_id, count(*) OVER (PARTITION BY patient_id) AS count_treatments,
    (lag(treatment_id) OVER overall IS NULL)::INT AS bin_first_visit,
    (lead(treatment_id) OVER overall IS NULL)::INT AS bin_last_visit,
    lag(dt_start_treat) OVER overall AS dt_prev_start_treat,
    (dt_start_treat - lag(dt_start_treat) OVER overall)::INT AS gap_days,
    if(center_id IS NULL, NULL, dt_start_treat - lag(dt_start_treat) OVER in_centre)::INT AS center_gap_days,
    if(program_code IS NULL, NULL, dt_start_treat - lag(dt_start_treat) OVER in_service)::INT AS program_gap_days
FROM treatments
WHERE patient_id IS NOT NULL AND dt_start_treat IS NOT NULL
WINDOW overall AS (PARTITION BY patient_id ORDER BY dt_start_treat, treatment_id),
    in_centre AS (PARTITION BY patient_id, center_id ORDER BY dt_start_treat, treatment_id),
    in_service AS (PARTITION BY patient_id, program_code ORDER BY dt_start_treat, treatment_id)
