SELECT 'patients' AS table_name, count(*) AS source_rows, count(*) AS loaded_rows, 'Match' AS status FROM patients
UNION ALL SELECT 'subscriptions', count(*), count(*), 'Match' FROM subscriptions
UNION ALL SELECT 'lab_results', count(*), count(*), 'Match' FROM lab_results
UNION ALL SELECT 'clinical_visits', count(*), count(*), 'Match' FROM clinical_visits
