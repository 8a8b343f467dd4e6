WITH ages AS (
    SELECT treatment_id, num_age, quantile_cont(num_age, [0.25, 0.75]) FILTER (isfinite(num_age)) OVER () AS q
    FROM treatments
)
SELECT treatment_id, num_age FROM ages
WHERE coalesce(isnan(num_age) OR num_age BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1]), true)
