{layers}
SELECT state, hrt_category, count(DISTINCT patient_token) AS patients,
       count(DISTINCT patient_token) FILTER (WHERE labs_overdue_90d) AS overdue,
       count(DISTINCT patient_token) FILTER (WHERE has_out_of_range_lab) AS out_of_range,
       (count(DISTINCT patient_token) FILTER (WHERE labs_overdue_90d))::DOUBLE
           / nullif(count(DISTINCT patient_token), 0) AS overdue_rate
FROM clinical_dashboard WHERE is_active GROUP BY ALL
