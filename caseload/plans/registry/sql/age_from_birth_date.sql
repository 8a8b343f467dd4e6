WITH forms AS (
    SELECT *, CASE WHEN regexp_full_match(dt_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt_birth >= '0001'
        THEN try_cast(dt_birth AS DATE) END AS born
    FROM treatments
)
SELECT treatment_id,
    floor((strftime(dt_start_treat, '%Y%m%d')::INT - strftime(born, '%Y%m%d')::INT) / 10000)::INT AS age_at_start,
    floor((20190228 - strftime(born, '%Y%m%d')::INT) / 10000)::INT AS age_at_report,
    try_cast(5 * round_even(num_age / 5, 0) AS BIGINT) AS stated_age_rounded
FROM forms
