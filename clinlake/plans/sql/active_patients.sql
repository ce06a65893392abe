{layers}
SELECT patient_token, substr(patient_token, 1, 8) AS display_id, gender_identity, hrt_category, state,
       subscription_status, age_band
FROM patient_context WHERE subscription_status = 'Active'
ORDER BY patient_token NULLS FIRST, display_id NULLS FIRST, gender_identity NULLS FIRST,
         hrt_category NULLS FIRST, state NULLS FIRST, subscription_status NULLS FIRST, age_band NULLS FIRST
LIMIT 500
