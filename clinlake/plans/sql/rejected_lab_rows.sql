SELECT *, CASE WHEN lab_id IS NULL OR patient_id IS NULL THEN 'missing_id'
            WHEN result_value IS NULL OR isnan(result_value) THEN 'missing_value'
            WHEN result_value < 0 THEN 'negative_value' END AS reason
FROM lab_results
WHERE lab_id IS NULL OR patient_id IS NULL OR result_value IS NULL OR isnan(result_value) OR result_value < 0
