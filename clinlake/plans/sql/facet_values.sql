{layers}
, picker AS (
  SELECT patient_token, gender_identity, hrt_category, state FROM patient_context
  WHERE subscription_status = 'Active'
  ORDER BY patient_token NULLS FIRST, gender_identity NULLS FIRST, hrt_category NULLS FIRST, state NULLS FIRST,
           age_band NULLS FIRST
  LIMIT 500
)
SELECT DISTINCT 'gender_identity' AS facet, gender_identity AS value FROM picker
UNION SELECT DISTINCT 'hrt_category', hrt_category FROM picker
UNION SELECT DISTINCT 'state', state FROM picker
