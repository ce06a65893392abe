{layers}
, counted AS (
  SELECT CAST(date_trunc('month', enrollment_date) AS DATE) AS cohort_month, tenure_months, count(*) AS subscriptions
  FROM dim_patient WHERE subscription_status IS NOT NULL AND tenure_months IS NOT NULL
  GROUP BY ALL
)
SELECT cohort_month, tenure_months,
       CAST(sum(subscriptions) OVER (PARTITION BY cohort_month ORDER BY tenure_months DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS retained,
       CAST(sum(subscriptions) OVER (PARTITION BY cohort_month) AS BIGINT) AS cohort_size,
       sum(subscriptions) OVER (PARTITION BY cohort_month ORDER BY tenure_months DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(subscriptions) OVER (PARTITION BY cohort_month) AS retention
FROM counted
