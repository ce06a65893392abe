WITH after AS (
  WITH lab_results AS (SELECT * FROM main.lab_results WHERE received_at < TIMESTAMP '2025-01-01'),
       clinical_visits AS (SELECT * FROM main.clinical_visits WHERE received_at < TIMESTAMP '2025-01-01')
  SELECT * FROM ({layers} SELECT patient_token, rag_context_text FROM patient_context)),
before AS (
  WITH lab_results AS (SELECT * FROM main.lab_results WHERE received_at < TIMESTAMP '2024-12-01'),
       clinical_visits AS (SELECT * FROM main.clinical_visits WHERE received_at < TIMESTAMP '2024-12-01')
  SELECT * FROM ({layers} SELECT patient_token, rag_context_text FROM patient_context))
SELECT * FROM after EXCEPT SELECT * FROM before
