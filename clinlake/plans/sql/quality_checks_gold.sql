{layers}
, bronze_patients AS (SELECT * FROM patients)
, bronze_subscriptions AS (SELECT * FROM subscriptions)
, bronze_lab_results AS (SELECT * FROM lab_results)
, bronze_clinical_visits AS (SELECT * FROM clinical_visits)
SELECT 'dim_patient' AS table_name, 'patient_token' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT patient_token FROM dim_patient WHERE patient_token IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_patient' AS table_name, 'patient_id_raw' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT patient_id_raw FROM dim_patient WHERE patient_id_raw IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_patient' AS table_name, 'patient_token' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_token IS NULL) AS failures FROM dim_patient
UNION ALL
SELECT 'dim_patient' AS table_name, 'patient_id_raw' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_id_raw IS NULL) AS failures FROM dim_patient
UNION ALL
SELECT 'dim_patient' AS table_name, 'state' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE state IS NULL) AS failures FROM dim_patient
UNION ALL
SELECT 'dim_patient' AS table_name, 'gender_identity' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE gender_identity IS NULL) AS failures FROM dim_patient
UNION ALL
SELECT 'dim_patient' AS table_name, 'hrt_category' AS column_name, 'accepted_values' AS check_name, count(DISTINCT hrt_category) FILTER (WHERE hrt_category NOT IN ('Feminising HRT', 'Masculinising HRT', 'No HRT / Other')) AS failures FROM dim_patient
UNION ALL
SELECT 'fact_lab_results' AS table_name, 'lab_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT lab_id FROM fact_lab_results WHERE lab_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fact_lab_results' AS table_name, 'lab_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE lab_id IS NULL) AS failures FROM fact_lab_results
UNION ALL
SELECT 'fact_lab_results' AS table_name, 'patient_token' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_token IS NULL) AS failures FROM fact_lab_results
UNION ALL
SELECT 'fact_lab_results' AS table_name, 'result_value' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE result_value IS NULL) AS failures FROM fact_lab_results
UNION ALL
SELECT 'fact_lab_results' AS table_name, 'flag' AS column_name, 'accepted_values' AS check_name, count(DISTINCT flag) FILTER (WHERE flag NOT IN ('Normal', 'High', 'Low')) AS failures FROM fact_lab_results
UNION ALL
SELECT 'fact_visits' AS table_name, 'visit_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT visit_id FROM fact_visits WHERE visit_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fact_visits' AS table_name, 'visit_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE visit_id IS NULL) AS failures FROM fact_visits
UNION ALL
SELECT 'fact_visits' AS table_name, 'patient_token' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_token IS NULL) AS failures FROM fact_visits
UNION ALL
SELECT 'dim_state_policy' AS table_name, 'state' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE state IS NULL) AS failures FROM dim_state_policy
UNION ALL
SELECT 'dim_state_policy' AS table_name, 'policy_status' AS column_name, 'accepted_values' AS check_name, count(DISTINCT policy_status) FILTER (WHERE policy_status NOT IN ('Protected', 'Neutral', 'Restricted')) AS failures FROM dim_state_policy
UNION ALL
SELECT 'patient_context' AS table_name, 'patient_token' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT patient_token FROM patient_context WHERE patient_token IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'patient_context' AS table_name, 'patient_token' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_token IS NULL) AS failures FROM patient_context
UNION ALL
SELECT 'patient_context' AS table_name, 'rag_context_text' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE rag_context_text IS NULL) AS failures FROM patient_context
UNION ALL
SELECT 'patient_context' AS table_name, 'state' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE state IS NULL) AS failures FROM patient_context
