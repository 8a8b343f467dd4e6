WITH logs AS (
    SELECT treatment_id, num_age AS a, ord_freq_use::DOUBLE AS f,
        CASE WHEN a = 0 THEN '-inf'::DOUBLE WHEN a < 0 THEN 'nan'::DOUBLE ELSE ln(a) END AS ln_a,
        CASE WHEN f = 0 THEN '-inf'::DOUBLE WHEN f < 0 THEN 'nan'::DOUBLE ELSE ln(f) END AS ln_f
    FROM treatments
)
SELECT treatment_id,
    a * a AS num_age_pwr_2, ln_a AS num_age_log, ln_a / ln(2) AS num_age_log2, ln_a / ln(10) AS num_age_log10,
    f * f AS ord_freq_use_pwr_2, ln_f AS ord_freq_use_log, ln_f / ln(2) AS ord_freq_use_log2,
    ln_f / ln(10) AS ord_freq_use_log10
FROM logs
