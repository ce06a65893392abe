{layers}
SELECT * FROM fact_visits
