{layers}
SELECT patient_token, gender_identity, hrt_category, hrt_regimen, age_years, age_band, state, policy_status,
       subscription_status, plan_type, mrr, tenure_months, coalesce(completed_90d, 0) AS completed_90d,
       coalesce(no_shows_90d, 0) AS no_shows_90d, latest_lab_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_token
      ORDER BY rag_context_text COLLATE "binary" ASC NULLS LAST, policy_status COLLATE "binary" ASC NULLS LAST,
               gender_identity, hrt_category, hrt_regimen, age_years, age_band, state, subscription_status,
               plan_type, mrr, tenure_months, completed_90d, no_shows_90d, latest_lab_date) AS rn
  FROM patient_context
  WHERE patient_token IN (SELECT patient_token FROM patient_questions WHERE patient_token IS NOT NULL)
) WHERE rn = 1
