WITH accepted AS (
    SELECT *, CASE WHEN regexp_full_match(last_update, '[0-9][0-9]?/[0-9][0-9]?/[0-9][0-9]')
        THEN try_strptime(last_update, '%d/%m/%y')::DATE END AS updated
    FROM organisations
    WHERE org_id IS NOT NULL AND updated IS NOT NULL
      AND len([n FOR n IN [legal_status_id, address.zip_code] || coalesce([c.id FOR c IN categories_object], [])
               IF n NOT BETWEEN -32768 AND 32767]) = 0
      AND coalesce(abs(address.lat) <= 90, true) AND coalesce(abs(address.lon) <= 180, true)
), loads AS (
    SELECT *, fetched_at >= TIMESTAMP '2019-05-01' AS later FROM accepted
)
SELECT org_id, doc_seq, name_official_fr AS name_fr, updated AS last_update,
    CASE WHEN NOT later THEN 'kept' WHEN bool_and(later) OVER (PARTITION BY org_id) THEN 'inserted'
         ELSE 'replaced' END AS outcome
FROM loads
QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY later DESC, doc_seq DESC) = 1
