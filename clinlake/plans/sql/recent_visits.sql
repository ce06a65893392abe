{layers}
SELECT * FROM recent_visits
