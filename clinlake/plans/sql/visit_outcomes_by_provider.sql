{layers}
SELECT provider_id, visit_category, count(*) AS visits,
       count(*) FILTER (WHERE is_completed) AS completed, count(*) FILTER (WHERE is_no_show) AS no_shows,
       count(*) FILTER (WHERE is_canceled) AS canceled, count(DISTINCT patient_id_raw) AS patients,
       (count(*) FILTER (WHERE is_no_show))::DOUBLE / count(*) AS no_show_rate
FROM fact_visits GROUP BY ALL
