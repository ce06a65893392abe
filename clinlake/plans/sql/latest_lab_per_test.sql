{layers}
SELECT * FROM latest_lab_per_test
