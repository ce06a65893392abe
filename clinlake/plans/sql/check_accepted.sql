SELECT test_name AS value, count(*) AS rows FROM lab_results
WHERE test_name IS NOT NULL AND test_name NOT IN ('Estradiol', 'Testosterone', 'Hemoglobin', 'Potassium')
GROUP BY 1
