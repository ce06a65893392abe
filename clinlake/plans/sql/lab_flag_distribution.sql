SELECT test_name, flag, count(*) AS result_count, round(avg(CAST(result_value AS DOUBLE)), 2) AS avg_value
FROM lab_results GROUP BY ALL ORDER BY test_name NULLS FIRST, flag NULLS FIRST
