SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_day, test_name, count(*) AS deliveries,
       count(DISTINCT lab_id) AS distinct_labs,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(CAST(date AS TIMESTAMP)) >= 30 * 86400000000) AS late
FROM lab_results GROUP BY ALL
