WITH registry AS (SELECT column_name FROM (DESCRIBE treatments))
SELECT column_name AS col_name, 'all' AS dataset_name, (SELECT count(*) FROM treatments) AS dataset_rows
FROM (FROM registry UNION ALL SELECT 'CURRENT_DATA')
WHERE column_name <> 'remark' AND NOT starts_with(column_name, 'bin_prod_')
UNION ALL
SELECT column_name, 'profiles', (SELECT count(*) FROM patient_profiles)
FROM (DESCRIBE patient_profiles) ANTI JOIN registry USING (column_name)
UNION ALL
SELECT 'age_stated', 'identified', count(patient_id) FROM treatments
