WITH deliveries AS (
  SELECT *, hash(patient_id, date, test_name, result_value, unit, flag) IS DISTINCT FROM lag(hash(patient_id, date, test_name, result_value, unit, flag)) OVER w AS opens
  FROM (SELECT DISTINCT * FROM lab_results) WINDOW w AS (PARTITION BY lab_id ORDER BY received_at)),
versions AS (SELECT *, lead(received_at) OVER (PARTITION BY lab_id ORDER BY received_at) AS next FROM deliveries WHERE opens)
SELECT lab_id, patient_id, date, test_name, result_value, unit, flag, received_at AS known_from, next AS known_to, next IS NULL AS is_current
FROM versions
