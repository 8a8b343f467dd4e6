SELECT * FROM (SELECT treatment_id, COLUMNS('^num_age|^ord_')::DOUBLE FROM treatments)
UNPIVOT (col_value FOR column_name IN (COLUMNS(* EXCLUDE (treatment_id))))
WHERE NOT isnan(col_value)
