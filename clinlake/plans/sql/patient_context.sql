{layers}
SELECT * FROM patient_context
