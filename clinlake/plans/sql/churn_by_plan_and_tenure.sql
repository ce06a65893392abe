{layers}
SELECT plan_type,
       CASE WHEN tenure_months < 3 THEN '0-3 months' WHEN tenure_months < 6 THEN '3-6 months'
            WHEN tenure_months < 12 THEN '6-12 months' WHEN tenure_months < 24 THEN '1-2 years'
            ELSE '2+ years' END AS tenure_cohort,
       count(DISTINCT patient_token) AS patient_count,
       count(*) FILTER (WHERE subscription_status = 'Active') AS active_count,
       count(*) FILTER (WHERE subscription_status = 'Canceled') AS churned_count,
       sum(mrr) AS total_mrr,
       avg(mrr) AS avg_mrr_per_patient, avg(tenure_months) AS avg_tenure_months,
       (count(*) FILTER (WHERE subscription_status = 'Canceled'))::DOUBLE
           / nullif(count(DISTINCT patient_token), 0) AS churn_rate
FROM dim_patient
GROUP BY ALL
