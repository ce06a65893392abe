{layers}
, subs AS (SELECT DISTINCT subscription_id, plan_type, start_date, end_date, CASE WHEN mrr IS NULL OR isnan(mrr) THEN 0 ELSE mrr END AS mrr
  FROM silver_subscriptions WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date))
, months AS (SELECT plan_type, CAST(unnest(generate_series(date_trunc('month', min(start_date)), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM subs GROUP BY plan_type)
, placed AS (SELECT m.month, m.plan_type, s.mrr,
    date_trunc('month', s.start_date) = m.month AS starts, coalesce(date_trunc('month', s.end_date) = m.month, false) AS ends,
    s.start_date <= last_day(m.month) AND (s.end_date IS NULL OR s.end_date > last_day(m.month)) AS closes
  FROM months m JOIN subs s USING (plan_type))
SELECT month, plan_type, lag(count(*) FILTER (WHERE closes), 1, 0) OVER w AS opening_count, count(*) FILTER (WHERE starts) AS new_count,
       count(*) FILTER (WHERE ends) AS ended_count, count(*) FILTER (WHERE closes) AS closing_count,
       lag(coalesce(sum(mrr) FILTER (WHERE closes), 0), 1, 0) OVER w AS opening_mrr, coalesce(sum(mrr) FILTER (WHERE starts), 0) AS new_mrr,
       coalesce(sum(mrr) FILTER (WHERE ends), 0) AS ended_mrr, coalesce(sum(mrr) FILTER (WHERE closes), 0) AS closing_mrr
FROM placed GROUP BY month, plan_type WINDOW w AS (PARTITION BY plan_type ORDER BY month)
