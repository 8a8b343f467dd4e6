WITH texts AS (
    SELECT 'organisations' AS entity, doc_seq AS row_id, field_name, 1 AS element_no, keyword
    FROM organisations UNPIVOT (keyword FOR field_name IN (access_fr, access_nl, lang_status))
    UNION ALL
    SELECT 'categories', category_id, field_name, generate_subscripts(words, 1)::INT, unnest(words)
    FROM categories UNPIVOT (words FOR field_name IN (keywords_fr, keywords_nl))
)
SELECT * FROM texts WHERE length(keyword) <= 256
