SELECT visit_id, patient_id, provider_id, date, visit_type, status, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) AS rn
  FROM clinical_visits WHERE visit_id IS NOT NULL) WHERE rn = 1
