SELECT patient_id, state, gender_identity, hrt_regimen, birth_date, start_date, is_active, TIMESTAMP '2025-01-01 06:00:00' AS _loaded_at FROM patients
