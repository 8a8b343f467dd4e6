WITH forms AS (SELECT *, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number FROM treatments)
SELECT treatment_id, left(program_code, 2) AS program_kind, substr(program_code, 4, 7) AS program_center,
    right(program_code, 2) AS program_unit,
    if(regexp_full_match(num_children, number), try_cast(num_children AS DOUBLE), NULL) AS children,
    if(regexp_full_match(idn_arrond_cent, number), try_cast(idn_arrond_cent AS DOUBLE), NULL) AS district,
    children IS NOT NULL AS children_is_number
FROM forms
