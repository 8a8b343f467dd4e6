SELECT 'treatments' AS source_table, treatment_id AS row_id, patient_id, yr_treatment, num_age AS age_num,
    ord_freq_use AS freq_use_ord, cat_main_prod AS main_prod, cat_sex
FROM treatments
UNION ALL BY NAME
SELECT 'patient_profiles' AS source_table, patient_id AS row_id, patient_id, yr_treatment, age_num,
    freq_use_ord, main_prod, sex_bin
FROM patient_profiles
