WITH sizes AS (
    SELECT center_id, yr_treatment, count(*) AS n_rows FROM treatments
    WHERE center_id IS NOT NULL AND yr_treatment IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT s.*, p.n_rows AS n_before,
        arg_min(s.n_rows, s.yr_treatment) OVER (PARTITION BY s.center_id) AS n_first
    FROM sizes s LEFT JOIN sizes p ON p.center_id = s.center_id AND p.yr_treatment = s.yr_treatment - 1
), rounded AS (
    SELECT *, (20000 * n_rows + n_first) // (2 * n_first) AS ratio,
        (20000 * abs(n_rows - n_before) + n_before) // (2 * n_before) AS change,
        (n_rows::HUGEINT * 1000000000000000 // n_first)::VARCHAR AS digits
    FROM compared
)
SELECT center_id, yr_treatment, n_rows,
    printf('%d.%02d%%', ratio // 100, ratio % 100) AS ratio_text,
    if(n_rows < n_before, '-', '') || printf('%d.%02d%%', change // 100, change % 100) AS change_text,
    (digits[1:3]::INT + 5) // 10 * pow(10, length(digits) - 17) AS ratio_short,
    if(n_rows < n_first, 'color: red', 'color: black') AS ratio_style,
    if(n_rows < n_before, 'color: red', 'color: black') AS change_style
FROM rounded
