SELECT DISTINCT * FROM lab_results
