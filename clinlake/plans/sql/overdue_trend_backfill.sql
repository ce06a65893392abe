{layers}
, per_token AS (
  SELECT patient_token, max(latest_lab_date) AS latest, bool_or(has_out_of_range_lab) AS oor
  FROM clinical_dashboard WHERE is_active GROUP BY 1
)
SELECT CAST(d AS DATE) AS as_of,
       (SELECT count(*) FROM per_token) AS active_patients,
       (SELECT count(*) FROM per_token WHERE latest IS NULL OR latest < CAST(d AS DATE) - INTERVAL 90 DAY) AS overdue,
       (SELECT count(*) FROM per_token WHERE oor) AS out_of_range
FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS t(d)
