SELECT visit_id, patient_id, provider_id, date, visit_type, status, TIMESTAMP '2025-01-01 06:00:00' AS _loaded_at FROM clinical_visits
