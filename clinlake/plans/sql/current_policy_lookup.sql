{layers}
SELECT p.patient_token, p.state, coalesce(o.n, 0) AS open_policies, CASE WHEN o.n = 1 THEN o.s END AS policy_status
FROM (SELECT patient_token, max(state COLLATE "binary") AS state FROM silver_patients GROUP BY 1) p
LEFT JOIN (SELECT state, count(*) AS n, max(policy_status) AS s FROM dim_state_policy
           WHERE is_current AND state IS NOT NULL GROUP BY 1) o ON p.state = o.state
