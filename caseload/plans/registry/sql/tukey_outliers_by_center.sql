WITH ages AS (
    SELECT treatment_id, center_id, num_age_first_use,
        quantile_cont(num_age_first_use, [0.25, 0.75]) OVER (PARTITION BY center_id) AS q
    FROM treatments WHERE center_id IS NOT NULL AND isfinite(num_age_first_use)
)
SELECT * EXCLUDE (q), q[1] - 1.5 * (q[2] - q[1]) AS fence_low, q[2] + 1.5 * (q[2] - q[1]) AS fence_high
FROM ages WHERE num_age_first_use NOT BETWEEN fence_low AND fence_high
