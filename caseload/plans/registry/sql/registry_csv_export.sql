SELECT treatment_id, dt_start_treat::VARCHAR AS dt_start_treat,
    replace(replace(if(isnan(num_age), NULL, num_age)::VARCHAR, '.', ','), 'inf', 'Infinity') AS num_age,
    replace(replace(if(isnan(num_age_first_use), NULL, num_age_first_use)::VARCHAR, '.', ','), 'inf', 'Infinity')
        AS num_age_first_use,
    ord_education::VARCHAR AS ord_education, nullif(cat_nationality, '') AS cat_nationality,
    nullif(remark, '') AS remark
FROM treatments
