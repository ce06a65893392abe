-- Layer definitions shared by the reference statements (DuckDB), as one WITH-list.
-- Run parameters: as_of 2025-01-01, loaded_at 2025-01-01 06:00:00 UTC.
WITH
silver_patients AS (
    SELECT sha256(patient_id) AS patient_token, patient_id AS patient_id_raw, state, gender_identity,
           hrt_regimen, birth_date, start_date, is_active,
           CAST(year(DATE '2025-01-01') - year(birth_date) AS BIGINT) AS age_years,
           CASE WHEN contains(hrt_regimen, 'Estradiol') THEN 'Feminising HRT'
                WHEN contains(hrt_regimen, 'Testosterone') THEN 'Masculinising HRT'
                ELSE 'No HRT / Other' END AS hrt_category,
           TIMESTAMP '2025-01-01 06:00:00' AS _loaded_at
    FROM patients
    WHERE patient_id IS NOT NULL AND start_date IS NOT NULL
),
silver_subscriptions AS (
    SELECT subscription_id, patient_id AS patient_id_raw, plan_type, status, mrr, start_date, end_date,
           mrr * 12 AS arr,
           CAST(12 * (year(coalesce(end_date, DATE '2025-01-01')) - year(start_date))
                + month(coalesce(end_date, DATE '2025-01-01')) - month(start_date) AS BIGINT) AS tenure_months,
           coalesce(status = 'Canceled', false) AS is_churned,
           TIMESTAMP '2025-01-01 06:00:00' AS _loaded_at
    FROM subscriptions
    WHERE subscription_id IS NOT NULL AND patient_id IS NOT NULL
),
silver_lab_results AS (
    SELECT lab_id, patient_id AS patient_id_raw, date AS lab_date, test_name,
           CAST(result_value AS DOUBLE) AS result_value, unit, flag,
           CASE test_name WHEN 'Estradiol' THEN 50.0 WHEN 'Testosterone' THEN 30.0
                          WHEN 'Hemoglobin' THEN 11.5 WHEN 'Potassium' THEN 3.5 END::DOUBLE AS ref_range_low,
           CASE test_name WHEN 'Estradiol' THEN 300.0 WHEN 'Testosterone' THEN 900.0
                          WHEN 'Hemoglobin' THEN 17.5 WHEN 'Potassium' THEN 5.5 END::DOUBLE AS ref_range_high,
           CASE test_name WHEN 'Estradiol' THEN 100.0 WHEN 'Testosterone' THEN 0.0 END::DOUBLE AS therapeutic_target_low,
           CASE test_name WHEN 'Estradiol' THEN 200.0 WHEN 'Testosterone' THEN 55.0 END::DOUBLE AS therapeutic_target_high,
           TIMESTAMP '2025-01-01 06:00:00' AS _loaded_at
    FROM lab_results
    WHERE lab_id IS NOT NULL AND patient_id IS NOT NULL AND result_value IS NOT NULL
      AND NOT isnan(result_value) AND result_value >= 0
),
silver_clinical_visits AS (
    SELECT visit_id, patient_id AS patient_id_raw, provider_id, date AS visit_date, visit_type, status,
           coalesce(status = 'Completed', false) AS is_completed,
           coalesce(status = 'No-Show', false) AS is_no_show,
           coalesce(status = 'Canceled', false) AS is_canceled,
           CASE WHEN visit_type = 'Intake' THEN 'Onboarding'
                WHEN contains(visit_type, 'HRT') THEN 'HRT Management'
                WHEN visit_type = 'Mental Health' THEN 'Behavioural Health'
                WHEN visit_type = 'Urgent' THEN 'Urgent Care'
                ELSE 'Administrative' END AS visit_category,
           TIMESTAMP '2025-01-01 06:00:00' AS _loaded_at
    FROM clinical_visits
    WHERE visit_id IS NOT NULL AND patient_id IS NOT NULL
),
dim_patient AS (
    SELECT p.patient_token, p.patient_id_raw, p.state, p.gender_identity, p.hrt_regimen, p.hrt_category,
           p.birth_date, p.age_years, p.start_date AS enrollment_date, p.is_active,
           s.status AS subscription_status, s.plan_type, s.mrr, s.arr, s.tenure_months, s.is_churned,
           s.start_date AS subscription_start_date, s.end_date AS subscription_end_date,
           CASE WHEN p.age_years < 25 THEN '18-24' WHEN p.age_years < 35 THEN '25-34'
                WHEN p.age_years < 45 THEN '35-44' WHEN p.age_years < 55 THEN '45-54' ELSE '55+' END AS age_band,
           TIMESTAMP '2025-01-01 06:00:00' AS _updated_at
    FROM silver_patients p LEFT JOIN silver_subscriptions s ON p.patient_id_raw = s.patient_id_raw
),
dim_state_policy AS (
    SELECT state, policy_status, restriction_type, effective_date, expiry_date, notes,
           effective_date AS valid_from, coalesce(expiry_date, DATE '9999-12-31') AS valid_to,
           expiry_date IS NULL AS is_current, TIMESTAMP '2025-01-01 06:00:00' AS _updated_at
    FROM state_policy
),
fact_lab_results AS (
    SELECT l.lab_id, d.patient_token, l.patient_id_raw, d.hrt_category, d.state, l.lab_date, l.test_name,
           l.result_value, l.unit, l.flag, l.ref_range_low, l.ref_range_high,
           l.therapeutic_target_low, l.therapeutic_target_high,
           coalesce(l.therapeutic_target_low IS NOT NULL
                    AND l.result_value BETWEEN l.therapeutic_target_low AND l.therapeutic_target_high, false)
               AS is_in_therapeutic_target,
           CASE WHEN l.therapeutic_target_low IS NOT NULL
                THEN l.result_value - (l.therapeutic_target_low + l.therapeutic_target_high) / 2 END
               AS deviation_from_target_midpoint,
           CAST(year(l.lab_date) AS BIGINT) AS lab_year, CAST(month(l.lab_date) AS BIGINT) AS lab_month,
           CAST(quarter(l.lab_date) AS BIGINT) AS lab_quarter, l._loaded_at
    FROM silver_lab_results l
    LEFT JOIN (SELECT patient_id_raw, patient_token, hrt_category, state FROM dim_patient) d
      ON l.patient_id_raw = d.patient_id_raw
),
fact_visits AS (
    SELECT v.visit_id, d.patient_token, v.patient_id_raw, v.provider_id, d.hrt_category, d.state, d.age_band,
           v.visit_date, v.visit_type, v.visit_category, v.status, v.is_completed, v.is_no_show, v.is_canceled,
           CAST(year(v.visit_date) AS BIGINT) AS visit_year, CAST(month(v.visit_date) AS BIGINT) AS visit_month,
           CAST(quarter(v.visit_date) AS BIGINT) AS visit_quarter, v._loaded_at
    FROM silver_clinical_visits v
    LEFT JOIN (SELECT patient_id_raw, patient_token, hrt_category, state, age_band FROM dim_patient) d
      ON v.patient_id_raw = d.patient_id_raw
),
latest_lab_per_test AS (
    SELECT patient_id_raw, test_name, lab_id, patient_token, lab_date, result_value, unit, flag,
           therapeutic_target_low, therapeutic_target_high, is_in_therapeutic_target
    FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id_raw, test_name
                                     ORDER BY lab_date DESC, lab_id DESC, result_value DESC,
                                              patient_token DESC NULLS LAST, unit DESC NULLS LAST,
                                              flag DESC NULLS LAST) AS rn
        FROM fact_lab_results
    ) WHERE rn = 1
),
lab_items AS (
    SELECT patient_id_raw, test_name,
           test_name || ' ' || regexp_replace(CAST(round(result_value, 1) AS VARCHAR), '\.0$', '') || ' ' || unit ||
           CASE WHEN is_in_therapeutic_target
                THEN ' [IN THERAPEUTIC TARGET ' || CAST(CAST(round(therapeutic_target_low) AS BIGINT) AS VARCHAR)
                     || '-' || CAST(CAST(round(therapeutic_target_high) AS BIGINT) AS VARCHAR) || ']'
                ELSE ' [' || flag || ' — outside target]' END AS item
    FROM latest_lab_per_test
),
lab_summaries AS (
    SELECT l.patient_id_raw, l.latest_lab_date, t.lab_text
    FROM (SELECT patient_id_raw, max(lab_date) AS latest_lab_date FROM latest_lab_per_test GROUP BY 1) l
    LEFT JOIN (
        SELECT patient_id_raw, string_agg(item, ', ' ORDER BY test_name COLLATE "binary") AS lab_text
        FROM lab_items WHERE item IS NOT NULL GROUP BY 1
    ) t ON l.patient_id_raw = t.patient_id_raw
),
recent_visits AS (
    SELECT patient_id_raw,
           count(*) FILTER (WHERE is_completed AND visit_date >= DATE '2025-01-01' - INTERVAL 90 DAY) AS completed_90d,
           count(*) FILTER (WHERE is_no_show AND visit_date >= DATE '2025-01-01' - INTERVAL 90 DAY) AS no_shows_90d
    FROM fact_visits GROUP BY 1
),
patient_context AS (
    SELECT d.patient_token, d.patient_id_raw, d.state, d.gender_identity, d.hrt_regimen, d.hrt_category,
           d.age_years, d.age_band, d.subscription_status, d.plan_type, d.mrr, d.tenure_months,
           ls.latest_lab_date, ls.lab_text, rv.completed_90d, rv.no_shows_90d, sp.policy_status,
           'Patient ' || substr(d.patient_token, 1, 8) || ': ' || d.gender_identity || ', age '
             || CAST(d.age_years AS VARCHAR) || ', state: ' || d.state || ' ('
             || coalesce(sp.policy_status, 'Unknown policy') || '). HRT: ' || d.hrt_category || ' ('
             || d.hrt_regimen || '). Subscription: ' || coalesce(d.subscription_status, 'Unknown') || ' ('
             || coalesce(d.plan_type, 'Unknown') || ', $' || CAST(CAST(round(d.mrr) AS BIGINT) AS VARCHAR)
             || '/mo, ' || CAST(coalesce(d.tenure_months, 0) AS VARCHAR) || ' months tenure). '
             || CASE WHEN ls.lab_text IS NULL THEN 'No lab results on file. '
                     ELSE 'Last labs (' || CAST(ls.latest_lab_date AS VARCHAR) || '): ' || ls.lab_text || '. ' END
             || 'Visits last 90 days: ' || CAST(coalesce(rv.completed_90d, 0) AS VARCHAR) || ' completed, '
             || CAST(coalesce(rv.no_shows_90d, 0) AS VARCHAR) || ' no-shows.' AS rag_context_text,
           TIMESTAMP '2025-01-01 06:00:00' AS _updated_at
    FROM dim_patient d
    LEFT JOIN lab_summaries ls ON d.patient_id_raw = ls.patient_id_raw
    LEFT JOIN recent_visits rv ON d.patient_id_raw = rv.patient_id_raw
    LEFT JOIN (SELECT state, policy_status FROM dim_state_policy WHERE is_current) sp ON d.state = sp.state
),
clinical_dashboard AS (
    SELECT d.patient_token, d.gender_identity, d.hrt_category, d.hrt_regimen, d.state, d.age_band,
           d.enrollment_date AS start_date, d.tenure_months, d.subscription_status, d.plan_type, d.mrr, d.is_active,
           e.result_value AS latest_estradiol_value, e.unit AS estradiol_unit, e.flag AS estradiol_flag,
           t.result_value AS latest_testosterone_value, t.unit AS testosterone_unit, t.flag AS testosterone_flag,
           k.result_value AS latest_potassium_value, k.flag AS potassium_flag,
           m.latest_lab_date,
           (m.latest_lab_date IS NULL OR m.latest_lab_date < DATE '2025-01-01' - INTERVAL 90 DAY) AS labs_overdue_90d,
           (coalesce(e.flag <> 'Normal', false) OR coalesce(t.flag <> 'Normal', false)
            OR coalesce(k.flag <> 'Normal', false)) AS has_out_of_range_lab
    FROM dim_patient d
    LEFT JOIN (SELECT patient_token, max(lab_date) AS latest_lab_date FROM fact_lab_results
               WHERE patient_token IS NOT NULL GROUP BY 1) m ON d.patient_token = m.patient_token
    LEFT JOIN (SELECT * FROM (SELECT patient_token, result_value, unit, flag, row_number() OVER (
                   PARTITION BY patient_token ORDER BY lab_date DESC, lab_id DESC, result_value DESC,
                   unit DESC NULLS LAST, flag DESC NULLS LAST) AS rn
               FROM fact_lab_results WHERE test_name = 'Estradiol' AND patient_token IS NOT NULL) WHERE rn = 1) e
      ON d.patient_token = e.patient_token
    LEFT JOIN (SELECT * FROM (SELECT patient_token, result_value, unit, flag, row_number() OVER (
                   PARTITION BY patient_token ORDER BY lab_date DESC, lab_id DESC, result_value DESC,
                   unit DESC NULLS LAST, flag DESC NULLS LAST) AS rn
               FROM fact_lab_results WHERE test_name = 'Testosterone' AND patient_token IS NOT NULL) WHERE rn = 1) t
      ON d.patient_token = t.patient_token
    LEFT JOIN (SELECT * FROM (SELECT patient_token, result_value, unit, flag, row_number() OVER (
                   PARTITION BY patient_token ORDER BY lab_date DESC, lab_id DESC, result_value DESC,
                   unit DESC NULLS LAST, flag DESC NULLS LAST) AS rn
               FROM fact_lab_results WHERE test_name = 'Potassium' AND patient_token IS NOT NULL) WHERE rn = 1) k
      ON d.patient_token = k.patient_token
)
