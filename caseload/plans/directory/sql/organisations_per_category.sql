WITH latest AS (
    SELECT * FROM organisations WHERE org_id IS NOT NULL
    QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY org_id)
), offers AS (
    SELECT org_id, is_interpreting, address.zip_code, unnest(categories_object).id AS category_id FROM latest
)
SELECT category_id, title_fr, count(DISTINCT org_id) AS n_organisations,
    count(DISTINCT org_id) FILTER (is_interpreting) AS n_interpreting, count(DISTINCT zip_code) AS n_zip_codes
FROM categories LEFT JOIN offers USING (category_id)
GROUP BY ALL
