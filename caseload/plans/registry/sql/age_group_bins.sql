WITH numbered AS (
    SELECT treatment_id,
        if(isnan(num_age) OR num_age IS NULL OR num_age <= -1, NULL, least(ceil((num_age + 1) / 5), 21))::INT AS a,
        if(isnan(num_age_first_use) OR num_age_first_use IS NULL, NULL,
           greatest(least(ceil((num_age_first_use - 9) / 5), 12), 1))::INT AS f
    FROM treatments
)
SELECT treatment_id,
    if(a = 21, '>= 100', (5 * a - 5) || ' - ' || (5 * a - 1)) AS age_group, a AS ord_age_group,
    CASE f WHEN 1 THEN '< 15' WHEN 12 THEN '>= 65' ELSE (5 * f + 5) || ' - ' || (5 * f + 9) END AS first_use_age_group,
    f AS ord_first_use_age_group
FROM numbered
