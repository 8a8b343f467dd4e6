SELECT treatment_id, program_code,
    if(program_code IS NULL, NULL, dense_rank() OVER (ORDER BY program_code NULLS LAST) - 1) AS program_no
FROM treatments
