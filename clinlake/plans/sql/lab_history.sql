{layers}
SELECT patient_token, CAST(rank AS INTEGER) AS rank, test_name, result_value, unit, flag, is_in_therapeutic_target,
       therapeutic_target_low, therapeutic_target_high, lab_date FROM (
  SELECT f.*, row_number() OVER (PARTITION BY f.patient_token
      ORDER BY lab_date DESC, test_name ASC, lab_id DESC, result_value DESC) AS rank
  FROM fact_lab_results f
  WHERE f.patient_token IN (SELECT patient_token FROM patient_questions WHERE patient_token IS NOT NULL)
) WHERE rank <= 20
