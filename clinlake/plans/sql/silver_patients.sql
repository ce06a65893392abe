{layers}
SELECT * FROM silver_patients
