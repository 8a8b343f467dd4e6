WITH forms AS (
    SELECT *, coalesce(yr_treatment BETWEEN 2014 AND 2016, false) AS is_training,
        if(isfinite(num_age), num_age, NULL) AS a, ord_education::DOUBLE AS b, ord_freq_use::DOUBLE AS c
    FROM treatments
), cells AS (
    SELECT treatment_id, is_training, unnest([1, 2, 3]) AS place,
        unnest(['cat_sex', 'cat_main_prod', 'program_code']) AS column_name,
        unnest([cat_sex, cat_main_prod, program_code]) AS col_value
    FROM forms
), slots AS (
    SELECT *, 7 + row_number() OVER (ORDER BY place, col_value) AS slot
    FROM (SELECT DISTINCT place, col_value FROM cells WHERE is_training AND col_value IS NOT NULL)
), lists AS (
    SELECT treatment_id, list(slot ORDER BY place) FILTER (slot IS NOT NULL) AS active,
        list(column_name ORDER BY place) FILTER (slot IS NULL AND col_value IS NOT NULL) AS unseen
    FROM cells LEFT JOIN slots USING (place, col_value)
    GROUP BY treatment_id
)
SELECT treatment_id, is_training,
    [a, b, c, if(a > -1, least(ceil((a + 1) / 5), 21), NULL), a * b, a * c, b * c] AS numbers,
    coalesce(active, []) AS active_slots, coalesce(unseen, []) AS unseen_columns,
    (SELECT 7 + count(*) FROM slots) AS n_slots
FROM forms JOIN lists USING (treatment_id)
