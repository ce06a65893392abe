SELECT patient_id,
       count(*) FILTER (WHERE status = 'Completed' AND date >= DATE '2025-01-01' - INTERVAL 90 DAY) AS completed_90d,
       count(*) FILTER (WHERE status = 'No-Show' AND date >= DATE '2025-01-01' - INTERVAL 90 DAY) AS no_shows_90d
FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) AS v
      FROM clinical_visits WHERE visit_id IS NOT NULL AND patient_id IS NOT NULL)
WHERE v = 1 GROUP BY 1
