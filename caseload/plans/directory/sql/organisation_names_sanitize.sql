WITH texts AS (
    SELECT doc_seq, unnest(['fr', 'nl']) AS language, unnest([name_official_fr, name_official_nl]) AS name
    FROM organisations
), latin AS (
    -- Only Latin letters lose their accents, so they are treated one by one.
    SELECT *, list_reduce(
        [if(unicode(c) BETWEEN 192 AND 383 OR unicode(c) BETWEEN 768 AND 879, strip_accents(c), c)
         FOR c IN string_split(name, '')],
        lambda a, b: a || b) AS text
    FROM texts
), plain AS (
    SELECT *, replace(replace(replace(replace(replace(translate(text, '’' || chr(160), ''' '),
        'œ', 'oe'), 'Œ', 'OE'), 'æ', 'ae'), 'Æ', 'AE'), 'ß', 'ss') AS letters
    FROM latin
), bare AS (
    SELECT *, regexp_replace(
        regexp_replace(letters, '^[\t-\r \x{85}\pZ]+|[\t-\r \x{85}\pZ]+$', '', 'g'), '\([^()]*\)', '', 'g') AS words
    FROM plain
), sanitized AS (
    SELECT *, trim(regexp_replace(words, '['' /,_-]+', '_', 'g'), '_') AS code FROM bare
)
SELECT doc_seq, upper(max(code) FILTER (language = 'fr')) AS code_fr, max(code) FILTER (language = 'nl') AS code_nl
FROM sanitized GROUP BY ALL
