SELECT 'subscriptions' AS table_name, count(*) AS orphan_count FROM subscriptions c
  WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
UNION ALL SELECT 'lab_results', count(*) FROM lab_results c
  WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
UNION ALL SELECT 'clinical_visits', count(*) FROM clinical_visits c
  WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
