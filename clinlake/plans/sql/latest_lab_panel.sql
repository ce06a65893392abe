{layers}
, history AS (
  SELECT * FROM (
    SELECT f.*, row_number() OVER (PARTITION BY f.patient_token
        ORDER BY lab_date DESC, test_name ASC, lab_id DESC, result_value DESC) AS rank
    FROM fact_lab_results f
    WHERE f.patient_token IN (SELECT patient_token FROM patient_questions WHERE patient_token IS NOT NULL)
  ) WHERE rank <= 20
)
, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_token, test_name ORDER BY rank) AS pick FROM history
  ) WHERE pick = 1
)
SELECT patient_token, test_name, result_value, unit, flag, lab_date,
       CASE WHEN therapeutic_target_low IS NOT NULL
            THEN CASE WHEN is_in_therapeutic_target THEN 'IN TARGET' ELSE 'OUT OF TARGET' END END AS target_label,
       test_name || ': ' || printf('%.1f', result_value) || ' ' || coalesce(unit, 'None') || ' '
         || coalesce(flag, 'None')
         || CASE WHEN therapeutic_target_low IS NOT NULL
                 THEN ' [' || CASE WHEN is_in_therapeutic_target THEN 'IN TARGET' ELSE 'OUT OF TARGET' END || ': '
                      || printf('%.0f', therapeutic_target_low) || '–' || printf('%.0f', therapeutic_target_high) || ']'
                 ELSE '' END AS display
FROM firsts
