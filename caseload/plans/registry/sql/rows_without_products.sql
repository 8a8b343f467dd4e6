SELECT treatment_id, center_id, cat_main_prod FROM treatments WHERE COLUMNS('^bin_prod_') = 0
