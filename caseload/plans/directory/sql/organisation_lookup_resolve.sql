WITH latest AS (
    SELECT * FROM organisations WHERE org_id IS NOT NULL
    QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY org_id)
), titled AS (
    SELECT *, (SELECT map(list(category_id), list(title_fr)) FROM categories) AS titles FROM latest
)
SELECT org_id, doc_seq, label_fr AS legal_status_fr, label_nl AS legal_status_nl,
    [titles[c.id] FOR c IN categories_object] AS category_titles_fr,
    coalesce(len([c FOR c IN categories_object IF map_contains(titles, c.id) IS NOT TRUE]), 0)::INT
        AS unknown_categories
FROM titled LEFT JOIN legal_statuses USING (legal_status_id)
