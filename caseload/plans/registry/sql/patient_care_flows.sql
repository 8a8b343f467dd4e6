WITH steps AS (
    SELECT patient_id, center_id != lag(center_id) OVER history AS has_moved,
        lag(cat_reg) OVER history AS from_region, lag(cat_type_of_program) OVER history AS from_type,
        cat_reg AS to_region, cat_type_of_program AS to_type,
        dt_start_treat - lag(dt_start_treat) OVER history AS gap_days
    FROM treatments
    WHERE patient_id IS NOT NULL AND dt_start_treat IS NOT NULL AND center_id IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY dt_start_treat, treatment_id)
)
SELECT from_region, from_type, to_region, to_type, count(*) AS n_moves, count(DISTINCT patient_id) AS n_patients,
    median(gap_days)::DOUBLE AS median_gap_days,
    count(*) / sum(count(*)) OVER (PARTITION BY from_region, from_type) AS share_of_origin
FROM steps WHERE has_moved GROUP BY from_region, from_type, to_region, to_type
