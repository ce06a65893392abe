{layers}
SELECT * FROM silver_lab_results
