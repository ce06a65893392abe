{layers}
SELECT * FROM dim_state_policy
