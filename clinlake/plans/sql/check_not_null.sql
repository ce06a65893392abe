SELECT 'lab_results' AS table_name, 'result_value' AS column_name,
       count(*) FILTER (WHERE result_value IS NULL) AS failures FROM lab_results
