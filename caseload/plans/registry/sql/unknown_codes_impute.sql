WITH answers AS (
    SELECT treatment_id, if(isnan(num_age_first_use), NULL, num_age_first_use) AS age,
        ord_education::DOUBLE AS education,
        if(isfinite(age) AND age NOT IN (-1, 99), age, NULL) AS known_age, nullif(education, -1) AS known_education
    FROM treatments
)
SELECT treatment_id,
    if(age IN (-1, 99), avg(known_age) OVER (), age) AS num_age_first_use_mean,
    if(age IN (-1, 99), median(known_age) OVER (), age) AS num_age_first_use_median,
    if(education = -1, avg(known_education) OVER (), education) AS ord_education_mean,
    if(education = -1, median(known_education) OVER (), education) AS ord_education_median
FROM answers
