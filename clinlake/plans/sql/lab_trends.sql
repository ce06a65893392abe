{layers}
SELECT CAST(date_trunc('quarter', lab_date) AS DATE) AS lab_quarter_start,
       CAST(year(date_trunc('quarter', lab_date)) AS BIGINT) AS lab_year,
       CAST(quarter(date_trunc('quarter', lab_date)) AS BIGINT) AS lab_quarter_num,
       test_name, unit, hrt_category, state,
       count(*) AS lab_count, count(DISTINCT patient_token) AS unique_patients,
       avg(result_value) AS avg_result_value, min(result_value) AS min_result_value,
       max(result_value) AS max_result_value, stddev_samp(result_value) AS stddev_result_value,
       count(*) FILTER (WHERE is_in_therapeutic_target) AS in_target_count,
       count(*) FILTER (WHERE flag = 'Normal') AS normal_count,
       count(*) FILTER (WHERE flag = 'High') AS high_count,
       count(*) FILTER (WHERE flag = 'Low') AS low_count,
       (count(*) FILTER (WHERE is_in_therapeutic_target))::DOUBLE / count(*) AS therapeutic_target_rate,
       avg(deviation_from_target_midpoint) AS avg_deviation_from_target
FROM fact_lab_results
GROUP BY ALL
