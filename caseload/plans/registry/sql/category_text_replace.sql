WITH replaced AS (
    SELECT treatment_id,
        replace(replace(COLUMNS('^cat_(referral|lvn_stat_where|income_stat|labour_stat)$'), ' / ', '/'), '/ ', '/'),
        regexp_replace(remark, '[ \t\r\n]+', ' ', 'g') AS remark
    FROM treatments
)
SELECT treatment_id,
    regexp_replace(COLUMNS(* EXCLUDE (treatment_id)), '^[\t-\r \x{85}\pZ]+|[\t-\r \x{85}\pZ]+$', '', 'g')
FROM replaced
