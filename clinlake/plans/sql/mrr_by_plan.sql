SELECT status, plan_type, count(*) AS patient_count, round(sum(mrr), 2) AS total_mrr,
       round(avg(mrr), 2) AS avg_mrr
FROM subscriptions GROUP BY ALL ORDER BY status NULLS FIRST, plan_type NULLS FIRST
