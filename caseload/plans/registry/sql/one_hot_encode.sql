WITH texts AS (
    SELECT treatment_id, unnest([1, 2, 3]) AS place, unnest([
        'DUM_cat_sex_' || cat_sex, 'DUM_cat_nationality_' || cat_nationality, 'DUM_cat_referral_' || cat_referral
    ]) AS text
    FROM treatments
), plain AS (
    SELECT *, replace(replace(replace(replace(replace(translate(strip_accents(text), '’' || chr(160), ''' '),
        'œ', 'oe'), 'Œ', 'OE'), 'æ', 'ae'), 'Æ', 'AE'), 'ß', 'ss') AS letters
    FROM texts
), bare AS (
    SELECT *, regexp_replace(
        regexp_replace(letters, '^[\t-\r \x{85}\pZ]+|[\t-\r \x{85}\pZ]+$', '', 'g'), '\([^()]*\)', '', 'g') AS words
    FROM plain
), sanitized AS (
    SELECT *, upper(trim(regexp_replace(words, '['' /,_-]+', '_', 'g'), '_')) AS code FROM bare
)
SELECT treatment_id, coalesce(list(code ORDER BY place) FILTER (code IS NOT NULL), []) AS active,
    (SELECT count(DISTINCT code)::INT FROM sanitized) AS n_indicators
FROM sanitized GROUP BY treatment_id
