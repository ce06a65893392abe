SELECT patient_id, test_name, lab_id, date, result_value, unit, flag, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id, test_name ORDER BY date DESC, lab_id DESC) AS rn
  FROM (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY lab_id ORDER BY received_at DESC) AS v
          FROM lab_results WHERE lab_id IS NOT NULL) WHERE v = 1)
  WHERE patient_id IS NOT NULL AND result_value IS NOT NULL AND NOT isnan(result_value) AND result_value >= 0
) WHERE rn = 1
