SELECT lab_id, patient_id, date, test_name, result_value, unit, flag, TIMESTAMP '2025-01-01 06:00:00' AS _loaded_at FROM lab_results
