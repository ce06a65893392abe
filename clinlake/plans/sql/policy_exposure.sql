{layers}
SELECT policy_status, count(DISTINCT patient_token) AS patients,
       count(DISTINCT patient_token) FILTER (WHERE subscription_status = 'Active') AS active_patients,
       sum(mrr) FILTER (WHERE subscription_status = 'Active') AS active_mrr,
       count(DISTINCT state) AS states
FROM patient_context GROUP BY ALL
