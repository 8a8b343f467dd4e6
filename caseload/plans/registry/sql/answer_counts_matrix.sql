WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM treatments)
    UNPIVOT INCLUDE NULLS (col_value FOR column_name IN (COLUMNS(*)))
), texts AS (
    SELECT column_name, col_value AS text FROM cells
    WHERE column_name IN (SELECT column_name FROM cells WHERE col_value IN ('Oui', 'Non', 'Inconnu'))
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
SELECT column_name, nullif(count(*) FILTER (code = 'OUI'), 0) AS n_oui,
    nullif(count(*) FILTER (code = 'NON'), 0) AS n_non, nullif(count(*) FILTER (code = 'INCONNU'), 0) AS n_inconnu
FROM sanitized GROUP BY ALL
