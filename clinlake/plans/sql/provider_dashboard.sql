{layers}
, current_visits AS (SELECT * FROM clinical_visits WHERE visit_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) = 1)
, assigned AS (SELECT DISTINCT provider_id, sha256(patient_id) AS patient_token FROM current_visits WHERE provider_id IS NOT NULL AND patient_id IS NOT NULL)
SELECT a.provider_id, d.* FROM assigned a JOIN clinical_dashboard d ON d.patient_token = a.patient_token
