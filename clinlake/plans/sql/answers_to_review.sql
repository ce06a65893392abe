WITH asked AS (SELECT DISTINCT request_id, asked_at, patient_token FROM patient_questions)
, deliveries AS (SELECT DISTINCT * FROM lab_results)
, concerned AS (SELECT DISTINCT a.request_id, a.asked_at, a.patient_token, l.lab_id FROM asked a JOIN deliveries l ON sha256(l.patient_id) = a.patient_token)
, seen AS (SELECT c.request_id, c.asked_at, c.patient_token AS token, l.*, l.received_at <= c.asked_at AS in_time FROM concerned c JOIN deliveries l USING (lab_id))
, known AS (
  SELECT *, 'then' AS moment FROM (SELECT * FROM seen WHERE in_time) QUALIFY row_number() OVER (PARTITION BY request_id, lab_id ORDER BY received_at DESC) = 1
  UNION ALL
  SELECT *, 'now' AS moment FROM seen QUALIFY row_number() OVER (PARTITION BY request_id, lab_id ORDER BY received_at DESC) = 1)
, latest AS (SELECT * FROM known WHERE sha256(patient_id) = token AND NOT isnan(result_value) AND result_value >= 0 AND date <= CAST(asked_at AS DATE)
  QUALIFY row_number() OVER (PARTITION BY moment, request_id, test_name ORDER BY date DESC, lab_id COLLATE "binary" DESC) = 1)
SELECT coalesce(t.request_id, n.request_id) AS request_id, coalesce(t.asked_at, n.asked_at) AS asked_at, coalesce(t.token, n.token) AS patient_token,
       coalesce(t.test_name, n.test_name) AS test_name, t.lab_id AS then_lab_id, t.date AS then_date, t.result_value AS then_value, t.flag AS then_flag,
       n.lab_id AS now_lab_id, n.date AS now_date, n.result_value AS now_value, n.flag AS now_flag
FROM (SELECT * FROM latest WHERE moment = 'then') t FULL JOIN (SELECT * FROM latest WHERE moment = 'now') n ON n.request_id = t.request_id AND n.test_name = t.test_name
WHERE (t.lab_id, t.date, t.result_value, t.unit, t.flag) IS DISTINCT FROM (n.lab_id, n.date, n.result_value, n.unit, n.flag)
