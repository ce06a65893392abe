{layers}
SELECT f.hrt_category, f.test_name,
       CASE WHEN d.tenure_months < 3 THEN '0-3 months' WHEN d.tenure_months < 6 THEN '3-6 months'
            WHEN d.tenure_months < 12 THEN '6-12 months' WHEN d.tenure_months < 24 THEN '1-2 years'
            ELSE '2+ years' END AS tenure_cohort,
       count(*) AS results, count(*) FILTER (WHERE f.is_in_therapeutic_target) AS in_target,
       (count(*) FILTER (WHERE f.is_in_therapeutic_target))::DOUBLE / count(*) AS target_rate
FROM fact_lab_results f JOIN dim_patient d ON f.patient_token = d.patient_token
WHERE f.therapeutic_target_low IS NOT NULL
GROUP BY ALL
