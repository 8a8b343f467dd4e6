SELECT row_number() OVER (ORDER BY count(*) DESC, program_code)::INT AS place, program_code, count(*) AS n_rows
FROM treatments WHERE program_code IS NOT NULL
GROUP BY program_code
QUALIFY place <= 20
