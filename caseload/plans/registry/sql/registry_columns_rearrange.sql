SELECT treatment_id, num_age AS age_num, num_age_first_use AS age_first_use_num, cat_income_stat AS cat_income_fr,
    cat_labour_stat AS cat_labour_fr, ord_education AS education_ord, ord_freq_use AS freq_use_ord,
    cat_lvn_stat_where AS socio_cat_lvn_where_fr, cat_lvn_stat_with_whom AS socio_cat_lvn_with_whom_fr, cat_sex AS sex
FROM treatments
