SELECT doc_seq, fetched_at, org_id, name_official_fr, description_fr, tel_fr, categories_object,
    address IS NOT NULL AS has_address, address.zip_code
FROM organisations
