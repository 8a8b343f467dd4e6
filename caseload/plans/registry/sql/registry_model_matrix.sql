WITH forms AS (
    SELECT *, if(isfinite(num_age), num_age, NULL) AS a, ord_education::DOUBLE AS b, ord_freq_use::DOUBLE AS c,
        (SELECT list_sort(list_distinct(list(cat_sex))) FROM treatments) AS sexes,
        (SELECT list_sort(list_distinct(list(cat_main_prod))) FROM treatments) AS products
    FROM treatments
)
SELECT treatment_id, cat_prev_treat AS y,
    [a, b, c, if(a > -1, least(ceil((a + 1) / 5), 21), NULL), a * b, a * c, b * c]
        || [if(v = cat_sex, 1, 0) FOR v IN sexes] || [if(v = cat_main_prod, 1, 0) FOR v IN products] AS features
FROM forms
WHERE y IS NULL OR y NOT IN ('Inconnu', 'Refus')
