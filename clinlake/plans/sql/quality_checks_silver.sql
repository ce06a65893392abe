{layers}
, bronze_patients AS (SELECT * FROM patients)
, bronze_subscriptions AS (SELECT * FROM subscriptions)
, bronze_lab_results AS (SELECT * FROM lab_results)
, bronze_clinical_visits AS (SELECT * FROM clinical_visits)
SELECT 'silver_patients' AS table_name, 'patient_token' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT patient_token FROM silver_patients WHERE patient_token IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'silver_patients' AS table_name, 'patient_id_raw' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT patient_id_raw FROM silver_patients WHERE patient_id_raw IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'silver_patients' AS table_name, 'patient_token' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_token IS NULL) AS failures FROM silver_patients
UNION ALL
SELECT 'silver_patients' AS table_name, 'patient_id_raw' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_id_raw IS NULL) AS failures FROM silver_patients
UNION ALL
SELECT 'silver_patients' AS table_name, 'state' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE state IS NULL) AS failures FROM silver_patients
UNION ALL
SELECT 'silver_patients' AS table_name, 'hrt_category' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE hrt_category IS NULL) AS failures FROM silver_patients
UNION ALL
SELECT 'silver_patients' AS table_name, 'age_years' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE age_years IS NULL) AS failures FROM silver_patients
UNION ALL
SELECT 'silver_patients' AS table_name, 'hrt_category' AS column_name, 'accepted_values' AS check_name, count(DISTINCT hrt_category) FILTER (WHERE hrt_category NOT IN ('Feminising HRT', 'Masculinising HRT', 'No HRT / Other')) AS failures FROM silver_patients
UNION ALL
SELECT 'silver_subscriptions' AS table_name, 'subscription_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT subscription_id FROM silver_subscriptions WHERE subscription_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'silver_subscriptions' AS table_name, 'subscription_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE subscription_id IS NULL) AS failures FROM silver_subscriptions
UNION ALL
SELECT 'silver_subscriptions' AS table_name, 'patient_id_raw' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_id_raw IS NULL) AS failures FROM silver_subscriptions
UNION ALL
SELECT 'silver_subscriptions' AS table_name, 'mrr' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE mrr IS NULL) AS failures FROM silver_subscriptions
UNION ALL
SELECT 'silver_subscriptions' AS table_name, 'is_churned' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE is_churned IS NULL) AS failures FROM silver_subscriptions
UNION ALL
SELECT 'silver_lab_results' AS table_name, 'lab_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT lab_id FROM silver_lab_results WHERE lab_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'silver_lab_results' AS table_name, 'lab_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE lab_id IS NULL) AS failures FROM silver_lab_results
UNION ALL
SELECT 'silver_lab_results' AS table_name, 'patient_id_raw' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_id_raw IS NULL) AS failures FROM silver_lab_results
UNION ALL
SELECT 'silver_lab_results' AS table_name, 'result_value' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE result_value IS NULL) AS failures FROM silver_lab_results
UNION ALL
SELECT 'silver_clinical_visits' AS table_name, 'visit_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT visit_id FROM silver_clinical_visits WHERE visit_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'silver_clinical_visits' AS table_name, 'visit_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE visit_id IS NULL) AS failures FROM silver_clinical_visits
UNION ALL
SELECT 'silver_clinical_visits' AS table_name, 'patient_id_raw' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_id_raw IS NULL) AS failures FROM silver_clinical_visits
