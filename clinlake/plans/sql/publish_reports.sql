{layers}
SELECT 'clinical_dashboard' AS report, count(*) AS row_count FROM clinical_dashboard
UNION ALL SELECT 'lab_trends', count(*) FROM (SELECT DISTINCT date_trunc('quarter', lab_date), test_name, unit, hrt_category, state FROM fact_lab_results)
UNION ALL SELECT 'subscription_health', count(*) FROM (
  SELECT DISTINCT state, gender_identity, hrt_category, plan_type, subscription_status, date_trunc('month', enrollment_date),
         CASE WHEN tenure_months < 3 THEN 1 WHEN tenure_months < 6 THEN 2 WHEN tenure_months < 12 THEN 3 WHEN tenure_months < 24 THEN 4 ELSE 5 END
  FROM dim_patient)
