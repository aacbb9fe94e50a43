-- Distinct runners per period of seven days around 2021-01-01.
SELECT
    time_bucket(INTERVAL 7 DAYS, registration_date, DATE '2021-01-01')::VARCHAR AS week,
    count(DISTINCT runner_id) AS signup_count
FROM runners
GROUP BY ALL
