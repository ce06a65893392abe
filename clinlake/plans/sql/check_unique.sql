SELECT CAST(lab_id AS VARCHAR) AS value, count(*) AS occurrences FROM lab_results
WHERE lab_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
