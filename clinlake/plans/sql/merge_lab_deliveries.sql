SELECT lab_id, patient_id, date, test_name, result_value, unit, flag, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY lab_id ORDER BY received_at DESC) AS rn
  FROM lab_results WHERE lab_id IS NOT NULL) WHERE rn = 1
