WITH used AS (
    SELECT * EXCLUDE (bin_prod_heroin), bin_prod_heroin AS outcome FROM treatments WHERE bin_prod_heroin IN (0, 1)
), answers AS (
    SELECT treatment_id, outcome, 'DUM_' || question || '_' || answer AS text
    FROM (UNPIVOT used ON COLUMNS('^cat_') INTO NAME question VALUE answer)
), plain AS (
    SELECT text, replace(replace(replace(replace(replace(translate(strip_accents(text), '’' || chr(160), ''' '),
        'œ', 'oe'), 'Œ', 'OE'), 'æ', 'ae'), 'Æ', 'AE'), 'ß', 'ss') AS letters
    FROM (SELECT DISTINCT text FROM answers)
), bare AS (
    SELECT text, regexp_replace(
        regexp_replace(letters, '^[\t-\r \x{85}\pZ]+|[\t-\r \x{85}\pZ]+$', '', 'g'), '\([^()]*\)', '', 'g') AS words
    FROM plain
), active AS (
    SELECT treatment_id, outcome, upper(trim(regexp_replace(words, '['' /,_-]+', '_', 'g'), '_')) AS factor
    FROM answers JOIN bare USING (text)
    UNION
    SELECT treatment_id, outcome, upper(flag)
    FROM (UNPIVOT used ON COLUMNS('^bin_') INTO NAME flag VALUE state) WHERE state = 1
), pairs AS (
    SELECT a.factor AS factor_a, b.factor AS factor_b, count(*) AS n_rows, sum(a.outcome)::BIGINT AS n_outcome,
        (SELECT count(*) FROM used) AS n_used, (SELECT sum(outcome) FROM used) AS n_with
    FROM active a JOIN active b ON a.treatment_id = b.treatment_id AND a.factor <= b.factor
    GROUP BY a.factor, b.factor
), scored AS (
    SELECT *, (n_outcome * n_used - n_rows * n_with)
            / nullif(sqrt(n_rows::DOUBLE * (n_used - n_rows) * n_with * (n_used - n_with)), 0) AS correlation,
        if(abs(correlation) >= 1e-9, correlation, 0) AS r
    FROM pairs WHERE n_rows < n_used
)
SELECT factor_a, factor_b, n_rows, n_outcome, r, rank() OVER (ORDER BY round(abs(r), 9) DESC) - 1 AS strength_rank
FROM scored
