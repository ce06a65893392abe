{layers}
SELECT * FROM silver_clinical_visits
