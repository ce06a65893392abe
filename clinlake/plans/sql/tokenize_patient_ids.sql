SELECT patient_id, sha256(patient_id) AS patient_token FROM (
    SELECT patient_id FROM patients UNION SELECT patient_id FROM subscriptions
    UNION SELECT patient_id FROM lab_results UNION SELECT patient_id FROM clinical_visits
) WHERE patient_id IS NOT NULL
