SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'lab_results', count(*) FROM lab_results
UNION ALL SELECT 'clinical_visits', count(*) FROM clinical_visits
UNION ALL SELECT 'state_policy', count(*) FROM state_policy
UNION ALL SELECT 'guideline_pages', count(*) FROM guideline_pages
UNION ALL SELECT 'guideline_chunks', count(*) FROM guideline_chunks
UNION ALL SELECT 'patient_questions', count(*) FROM patient_questions
UNION ALL SELECT 'question_embeddings', count(*) FROM question_embeddings
