{layers}
SELECT patient_token, rag_context_text FROM patient_context
WHERE subscription_status = 'Active' AND hrt_category = 'Feminising HRT'
ORDER BY patient_token, rag_context_text NULLS LAST LIMIT 1
