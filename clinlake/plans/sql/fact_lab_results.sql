{layers}
SELECT * FROM fact_lab_results
