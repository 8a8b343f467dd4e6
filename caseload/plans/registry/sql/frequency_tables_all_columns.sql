WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(* EXCLUDE (treatment_id, entered_at, num_age, num_age_first_use))::VARCHAR FROM treatments)
    UNPIVOT INCLUDE NULLS (col_value FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT column_name, col_value, count(*) AS n_rows,
        sum(count(col_value)) OVER (PARTITION BY column_name)::BIGINT AS n_filled
    FROM cells GROUP BY column_name, col_value
)
SELECT * EXCLUDE (total),
    (100 * n_rows // total + (2 * (100 * n_rows % total) + 100 * n_rows // total % 2 > total)::INT) / 100 AS share
FROM (SELECT *, nullif(n_filled, 0) AS total FROM counts)
