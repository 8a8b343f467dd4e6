SELECT center_id, yr_treatment, count(*) AS n_rows,
    count(age) AS age_count, min(age) AS age_min, max(age) AS age_max, avg(age) AS age_mean
FROM (SELECT *, if(isfinite(num_age), num_age, NULL) AS age FROM treatments)
WHERE center_id IS NOT NULL AND yr_treatment IS NOT NULL
GROUP BY ALL
