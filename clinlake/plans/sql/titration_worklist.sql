{layers}
, targets (hrt_category, test_name, low, high) AS (VALUES ('Feminising HRT', 'Estradiol', 100, 200),
    ('Feminising HRT', 'Testosterone', 0, 55), ('Masculinising HRT', 'Testosterone', 300, 1000))
, current_labs AS (SELECT * FROM lab_results QUALIFY row_number() OVER (PARTITION BY lab_id ORDER BY received_at DESC) = 1)
, aimed AS (
  SELECT p.patient_token, t.hrt_category, t.test_name, l.lab_id, l.date AS lab_date, CAST(l.result_value AS DOUBLE) AS result_value, t.low, t.high,
         CAST(l.result_value AS DOUBLE) BETWEEN t.low AND t.high AS on_target,
         row_number() OVER (PARTITION BY p.patient_token, t.hrt_category, t.test_name ORDER BY l.date DESC, l.lab_id COLLATE "binary" DESC) AS back
  FROM current_labs l JOIN (SELECT DISTINCT patient_id_raw, patient_token, hrt_category FROM silver_patients) p ON p.patient_id_raw = l.patient_id
  JOIN targets t ON t.hrt_category = p.hrt_category AND t.test_name = l.test_name
  WHERE l.lab_id IS NOT NULL AND NOT isnan(l.result_value) AND l.result_value >= 0 AND l.date <= DATE '2025-01-01')
, streaks AS (SELECT *, coalesce(min(back) FILTER (WHERE on_target) OVER (PARTITION BY patient_token, hrt_category, test_name), 9223372036854775807) AS last_on FROM aimed)
SELECT patient_token, hrt_category, test_name, max(lab_date) FILTER (WHERE back = 1) AS lab_date, max(result_value) FILTER (WHERE back = 1) AS result_value,
       max(CASE WHEN result_value < low THEN 'below' ELSE 'above' END) FILTER (WHERE back = 1) AS side, count(*) AS results_off, min(lab_date) AS off_since
FROM streaks WHERE back < last_on GROUP BY patient_token, hrt_category, test_name
