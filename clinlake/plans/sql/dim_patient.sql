{layers}
SELECT * FROM dim_patient
