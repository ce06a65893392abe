{layers}
SELECT 'raw' AS layer, 'patients' AS table_name, (SELECT count(*) FROM patients) AS row_count
UNION ALL SELECT 'raw', 'subscriptions', (SELECT count(*) FROM subscriptions)
UNION ALL SELECT 'raw', 'lab_results', (SELECT count(*) FROM lab_results)
UNION ALL SELECT 'raw', 'clinical_visits', (SELECT count(*) FROM clinical_visits)
UNION ALL SELECT 'raw', 'state_policy', (SELECT count(*) FROM state_policy)
UNION ALL SELECT 'bronze', 'bronze_patients', (SELECT count(*) FROM patients)
UNION ALL SELECT 'bronze', 'bronze_subscriptions', (SELECT count(*) FROM subscriptions)
UNION ALL SELECT 'bronze', 'bronze_lab_results', (SELECT count(*) FROM lab_results)
UNION ALL SELECT 'bronze', 'bronze_clinical_visits', (SELECT count(*) FROM clinical_visits)
UNION ALL SELECT 'silver', 'silver_patients', (SELECT count(*) FROM silver_patients)
UNION ALL SELECT 'silver', 'silver_subscriptions', (SELECT count(*) FROM silver_subscriptions)
UNION ALL SELECT 'silver', 'silver_lab_results', (SELECT count(*) FROM silver_lab_results)
UNION ALL SELECT 'silver', 'silver_clinical_visits', (SELECT count(*) FROM silver_clinical_visits)
UNION ALL SELECT 'gold', 'dim_patient', (SELECT count(*) FROM dim_patient)
UNION ALL SELECT 'gold', 'dim_state_policy', (SELECT count(*) FROM dim_state_policy)
UNION ALL SELECT 'gold', 'fact_lab_results', (SELECT count(*) FROM fact_lab_results)
UNION ALL SELECT 'gold', 'fact_visits', (SELECT count(*) FROM fact_visits)
UNION ALL SELECT 'mart', 'patient_context', (SELECT count(*) FROM patient_context)
