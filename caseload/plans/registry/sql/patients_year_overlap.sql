WITH present AS (
    SELECT DISTINCT yr_treatment, patient_id, true AS now FROM treatments
    WHERE patient_id IS NOT NULL AND yr_treatment IS NOT NULL
), earlier AS (
    SELECT yr_treatment + 1 AS yr_treatment, patient_id, true AS formerly FROM present
)
SELECT yr_treatment, patient_id, CASE WHEN now AND formerly THEN 'stayed' WHEN now THEN 'came' ELSE 'left' END AS status
FROM present FULL JOIN earlier USING (yr_treatment, patient_id)
WHERE yr_treatment IN (SELECT yr_treatment FROM present INTERSECT SELECT yr_treatment FROM earlier)
