WITH ages AS (
    SELECT 'all' AS series, num_age AS x FROM treatments WHERE isfinite(x)
    UNION ALL
    SELECT 'outcome_' || bin_is_ambulatory, num_age FROM treatments
    WHERE isfinite(num_age) AND bin_is_ambulatory IN (0, 1)
), ranges AS (
    SELECT series, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM ages GROUP BY series
), bins AS (
    SELECT *, unnest(range(1, 11))::INT AS bin_no FROM ranges
)
SELECT series, bin_no, lo + (bin_no - 1) * (hi - lo) / 10 AS bin_low, lo + bin_no * (hi - lo) / 10 AS bin_high,
    count(*) FILTER (
        10 * (x - lo) >= (bin_no - 1) * (hi - lo) AND (10 * (x - lo) < bin_no * (hi - lo) OR bin_no = 10)) AS n_rows
FROM bins JOIN ages USING (series)
GROUP BY ALL
