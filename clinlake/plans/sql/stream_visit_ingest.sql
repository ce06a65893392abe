SELECT DISTINCT * FROM clinical_visits
