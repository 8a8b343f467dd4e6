WITH ages AS (
    SELECT cat_type_of_program, cat_main_prod, num_age AS x,
        quantile_cont(num_age, [0.25, 0.5, 0.75]) OVER (PARTITION BY cat_type_of_program, cat_main_prod) AS q
    FROM treatments WHERE cat_type_of_program IS NOT NULL AND cat_main_prod IS NOT NULL AND isfinite(num_age)
), judged AS (
    SELECT *, q[1] AS q1, q[2] AS q2, q[3] AS q3, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM ages
)
SELECT cat_type_of_program, cat_main_prod, count(*) AS n_rows, q1, q2, q3,
    least(min(x) FILTER (inside), q1) AS whisker_low, greatest(max(x) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM judged GROUP BY cat_type_of_program, cat_main_prod, q1, q2, q3
