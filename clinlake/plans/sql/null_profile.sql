SELECT 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS null_count FROM patients
UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS NULL) FROM patients
UNION ALL SELECT 'gender_identity', count(*) FILTER (WHERE gender_identity IS NULL) FROM patients
UNION ALL SELECT 'hrt_regimen', count(*) FILTER (WHERE hrt_regimen IS NULL) FROM patients
UNION ALL SELECT 'birth_date', count(*) FILTER (WHERE birth_date IS NULL) FROM patients
UNION ALL SELECT 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM patients
