SELECT treatment_id, cat_main_prod, coalesce(label_fr, cat_main_prod) AS main_prod_fr, code IS NOT NULL AS translated
FROM treatments LEFT JOIN label_dictionary ON code = cat_main_prod
