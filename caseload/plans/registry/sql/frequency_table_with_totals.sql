WITH complete AS (
    SELECT cat_reg, cat_main_prod FROM treatments WHERE cat_reg IS NOT NULL AND cat_main_prod IS NOT NULL
), lines AS (
    SELECT 1 AS part, 'value' AS row_kind, *, count(*) AS n_rows FROM complete GROUP BY ALL
    UNION ALL
    SELECT 2, 'null', NULL, NULL, count(*) FROM treatments
    WHERE cat_reg IS NULL OR cat_main_prod IS NULL HAVING count(*) > 0
    UNION ALL
    SELECT 3, 'total', NULL, NULL, count(*) FROM complete
), shares AS (
    SELECT *,
        100 * n_rows // total + (2 * (100 * n_rows % total) + 100 * n_rows // total % 2 > total)::INT AS hundredths
    FROM (SELECT *, (SELECT nullif(count(*), 0) FROM complete) AS total FROM lines)
)
SELECT (row_number() OVER so_far)::INT AS line_no, row_kind, cat_reg, cat_main_prod, n_rows, hundredths / 100 AS share,
    CASE WHEN part < 3 THEN sum(hundredths) OVER so_far / 100 END AS running_share
FROM shares
WINDOW so_far AS (ORDER BY part, cat_reg, cat_main_prod)
