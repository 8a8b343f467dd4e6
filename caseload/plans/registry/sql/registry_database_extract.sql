SELECT treatment_id, patient_id, center_id, dt_start_treat,
    CASE WHEN regexp_full_match(dt_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt_birth >= '0001'
        THEN try_cast(dt_birth AS DATE) END AS dt_birth,
    entered_at, if(isnan(num_age), NULL, num_age) AS num_age, cat_referral, remark
FROM treatments
