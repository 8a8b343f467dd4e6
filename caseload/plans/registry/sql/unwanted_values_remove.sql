SELECT treatment_id, patient_id, cat_referral FROM treatments
WHERE cat_referral IS NULL OR cat_referral NOT IN ('Inconnu', 'N/A')
