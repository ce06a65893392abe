{layers}
SELECT * FROM clinical_dashboard
