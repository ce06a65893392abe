{layers}
SELECT * FROM silver_subscriptions
