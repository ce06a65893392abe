{layers}
, chosen AS (SELECT i AS choice, list_filter([
    CASE WHEN i & 1 > 0 THEN 'state' END, CASE WHEN i & 2 > 0 THEN 'gender_identity' END, CASE WHEN i & 4 > 0 THEN 'hrt_regimen' END,
    CASE WHEN i & 8 > 0 THEN 'age_years' END, CASE WHEN i & 16 > 0 THEN 'plan_type' END, CASE WHEN i & 32 > 0 THEN 'latest_lab_date' END],
    lambda x: x IS NOT NULL) AS names FROM range(1, 64) t(i))
, valued AS (SELECT choice, patient_token, row(
    CASE WHEN choice & 1 > 0 THEN state END, CASE WHEN choice & 2 > 0 THEN gender_identity END, CASE WHEN choice & 4 > 0 THEN hrt_regimen END,
    CASE WHEN choice & 8 > 0 THEN age_years END, CASE WHEN choice & 16 > 0 THEN plan_type END, CASE WHEN choice & 32 > 0 THEN latest_lab_date END) AS value
  FROM patient_context, chosen)
, held AS (SELECT choice, value, count(DISTINCT patient_token) AS patients, min(patient_token) AS patient_token FROM valued GROUP BY choice, value)
SELECT array_to_string(names, ', ') AS attributes, count(value) AS combinations, count(DISTINCT patient_token) FILTER (WHERE patients = 1) AS singled_out,
       count(DISTINCT patient_token) FILTER (WHERE patients = 1) / nullif((SELECT count(DISTINCT patient_token) FROM patient_context), 0) AS share
FROM chosen LEFT JOIN held USING (choice) GROUP BY choice, names
