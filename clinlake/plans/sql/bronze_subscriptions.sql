SELECT subscription_id, patient_id, plan_type, status, mrr, start_date, end_date, TIMESTAMP '2025-01-01 06:00:00' AS _loaded_at FROM subscriptions
