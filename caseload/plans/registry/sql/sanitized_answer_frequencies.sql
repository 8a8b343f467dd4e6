WITH cells AS (
    SELECT * FROM (SELECT COLUMNS('^cat_')::VARCHAR FROM treatments)
    UNPIVOT INCLUDE NULLS (col_value FOR column_name IN (COLUMNS(*)))
), texts AS (
    SELECT column_name, col_value AS text FROM cells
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
), lines AS (
    SELECT column_name, if(code IS NULL, 2, 1) AS part, code, count(*) AS n_rows FROM sanitized GROUP BY ALL
    UNION ALL
    SELECT column_name, 3, NULL, count(code) FROM sanitized GROUP BY column_name
), shares AS (
    SELECT *,
        100 * n_rows // total + (2 * (100 * n_rows % total) + 100 * n_rows // total % 2 > total)::INT AS hundredths
    FROM (SELECT *, nullif(arg_max(n_rows, part) OVER (PARTITION BY column_name), 0) AS total FROM lines)
)
SELECT column_name, row_number() OVER so_far AS line_no, ['value', 'null', 'total'][part] AS row_kind,
    code AS col_value, n_rows, hundredths / 100 AS share,
    CASE WHEN part < 3 THEN sum(hundredths) OVER so_far / 100 END AS running_share
FROM shares
WINDOW so_far AS (PARTITION BY column_name ORDER BY part, code)
