{layers}
, visits AS (SELECT * FROM clinical_visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) = 1)
, placed AS (
  SELECT v.*, s.state FROM visits v
  LEFT JOIN (SELECT patient_token, max(state COLLATE "binary") AS state FROM silver_patients GROUP BY 1) s ON s.patient_token = sha256(v.patient_id)
  WHERE v.patient_id IS NOT NULL)
, counted AS (
  SELECT DISTINCT v.visit_id, v.patient_id, v.date, v.status, v.state, p.policy_status
  FROM placed v LEFT JOIN dim_state_policy p ON p.state = v.state AND p.valid_from <= v.date AND v.date < p.valid_to)
SELECT CAST(date_trunc('quarter', date) AS DATE) AS quarter_start, state, policy_status, count(*) AS visits,
       count(*) FILTER (WHERE status = 'Completed') AS completed, count(*) FILTER (WHERE status = 'No-Show') AS no_shows,
       count(*) FILTER (WHERE status = 'Canceled') AS canceled, count(DISTINCT patient_id) AS patients,
       count(*) FILTER (WHERE status = 'No-Show') / count(*) AS no_show_rate
FROM counted GROUP BY 1, 2, 3
