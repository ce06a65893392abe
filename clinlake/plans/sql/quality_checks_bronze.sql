{layers}
, bronze_patients AS (SELECT * FROM patients)
, bronze_subscriptions AS (SELECT * FROM subscriptions)
, bronze_lab_results AS (SELECT * FROM lab_results)
, bronze_clinical_visits AS (SELECT * FROM clinical_visits)
SELECT 'bronze_patients' AS table_name, 'patient_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT patient_id FROM bronze_patients WHERE patient_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'bronze_patients' AS table_name, 'patient_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_id IS NULL) AS failures FROM bronze_patients
UNION ALL
SELECT 'bronze_patients' AS table_name, 'state' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE state IS NULL) AS failures FROM bronze_patients
UNION ALL
SELECT 'bronze_patients' AS table_name, 'gender_identity' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE gender_identity IS NULL) AS failures FROM bronze_patients
UNION ALL
SELECT 'bronze_patients' AS table_name, 'birth_date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE birth_date IS NULL) AS failures FROM bronze_patients
UNION ALL
SELECT 'bronze_patients' AS table_name, 'start_date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE start_date IS NULL) AS failures FROM bronze_patients
UNION ALL
SELECT 'bronze_patients' AS table_name, 'is_active' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE is_active IS NULL) AS failures FROM bronze_patients
UNION ALL
SELECT 'bronze_subscriptions' AS table_name, 'subscription_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT subscription_id FROM bronze_subscriptions WHERE subscription_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'bronze_subscriptions' AS table_name, 'subscription_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE subscription_id IS NULL) AS failures FROM bronze_subscriptions
UNION ALL
SELECT 'bronze_subscriptions' AS table_name, 'patient_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_id IS NULL) AS failures FROM bronze_subscriptions
UNION ALL
SELECT 'bronze_subscriptions' AS table_name, 'plan_type' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE plan_type IS NULL) AS failures FROM bronze_subscriptions
UNION ALL
SELECT 'bronze_subscriptions' AS table_name, 'status' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE status IS NULL) AS failures FROM bronze_subscriptions
UNION ALL
SELECT 'bronze_subscriptions' AS table_name, 'mrr' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE mrr IS NULL) AS failures FROM bronze_subscriptions
UNION ALL
SELECT 'bronze_subscriptions' AS table_name, 'plan_type' AS column_name, 'accepted_values' AS check_name, count(DISTINCT plan_type) FILTER (WHERE plan_type NOT IN ('Monthly', 'Annual')) AS failures FROM bronze_subscriptions
UNION ALL
SELECT 'bronze_subscriptions' AS table_name, 'status' AS column_name, 'accepted_values' AS check_name, count(DISTINCT status) FILTER (WHERE status NOT IN ('Active', 'Canceled', 'Past Due')) AS failures FROM bronze_subscriptions
UNION ALL
SELECT 'bronze_lab_results' AS table_name, 'lab_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT lab_id FROM bronze_lab_results WHERE lab_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'bronze_lab_results' AS table_name, 'lab_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE lab_id IS NULL) AS failures FROM bronze_lab_results
UNION ALL
SELECT 'bronze_lab_results' AS table_name, 'patient_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_id IS NULL) AS failures FROM bronze_lab_results
UNION ALL
SELECT 'bronze_lab_results' AS table_name, 'date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE date IS NULL) AS failures FROM bronze_lab_results
UNION ALL
SELECT 'bronze_lab_results' AS table_name, 'test_name' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE test_name IS NULL) AS failures FROM bronze_lab_results
UNION ALL
SELECT 'bronze_lab_results' AS table_name, 'result_value' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE result_value IS NULL) AS failures FROM bronze_lab_results
UNION ALL
SELECT 'bronze_lab_results' AS table_name, 'unit' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE unit IS NULL) AS failures FROM bronze_lab_results
UNION ALL
SELECT 'bronze_lab_results' AS table_name, 'flag' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE flag IS NULL) AS failures FROM bronze_lab_results
UNION ALL
SELECT 'bronze_lab_results' AS table_name, 'test_name' AS column_name, 'accepted_values' AS check_name, count(DISTINCT test_name) FILTER (WHERE test_name NOT IN ('Estradiol', 'Testosterone', 'Hemoglobin', 'Potassium')) AS failures FROM bronze_lab_results
UNION ALL
SELECT 'bronze_lab_results' AS table_name, 'flag' AS column_name, 'accepted_values' AS check_name, count(DISTINCT flag) FILTER (WHERE flag NOT IN ('Normal', 'High', 'Low')) AS failures FROM bronze_lab_results
UNION ALL
SELECT 'bronze_clinical_visits' AS table_name, 'visit_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT visit_id FROM bronze_clinical_visits WHERE visit_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'bronze_clinical_visits' AS table_name, 'visit_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE visit_id IS NULL) AS failures FROM bronze_clinical_visits
UNION ALL
SELECT 'bronze_clinical_visits' AS table_name, 'patient_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_id IS NULL) AS failures FROM bronze_clinical_visits
UNION ALL
SELECT 'bronze_clinical_visits' AS table_name, 'provider_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE provider_id IS NULL) AS failures FROM bronze_clinical_visits
UNION ALL
SELECT 'bronze_clinical_visits' AS table_name, 'date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE date IS NULL) AS failures FROM bronze_clinical_visits
UNION ALL
SELECT 'bronze_clinical_visits' AS table_name, 'visit_type' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE visit_type IS NULL) AS failures FROM bronze_clinical_visits
UNION ALL
SELECT 'bronze_clinical_visits' AS table_name, 'status' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE status IS NULL) AS failures FROM bronze_clinical_visits
UNION ALL
SELECT 'bronze_clinical_visits' AS table_name, 'visit_type' AS column_name, 'accepted_values' AS check_name, count(DISTINCT visit_type) FILTER (WHERE visit_type NOT IN ('Intake', 'Follow-up HRT', 'Mental Health', 'Urgent', 'Lab Review')) AS failures FROM bronze_clinical_visits
UNION ALL
SELECT 'bronze_clinical_visits' AS table_name, 'status' AS column_name, 'accepted_values' AS check_name, count(DISTINCT status) FILTER (WHERE status NOT IN ('Completed', 'No-Show', 'Canceled')) AS failures FROM bronze_clinical_visits
