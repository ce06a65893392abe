SELECT coalesce(sum(total_mrr), 0.0) AS active_mrr, coalesce(sum(total_mrr), 0.0) * 12 AS active_arr
FROM (SELECT status, plan_type, round(sum(mrr), 2) AS total_mrr FROM subscriptions GROUP BY ALL)
WHERE status = 'Active'
