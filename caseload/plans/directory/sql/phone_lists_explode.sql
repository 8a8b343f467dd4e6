WITH places AS (
    SELECT *, unnest(if(len(tel_fr) > 0, range(1, len(tel_fr) + 1), [0]))::INT AS element_no
    FROM organisations WHERE coalesce(len(tel_fr), 0) = coalesce(len(tel_nl), 0)
)
SELECT doc_seq, element_no, org_id, name_official_fr,
    coalesce(tel_fr[element_no], '') AS tel_fr, coalesce(tel_nl[element_no], '') AS tel_nl
FROM places
