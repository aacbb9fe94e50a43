-- Distinct runners per week from Monday.
SELECT
    date_trunc('week', registration_date)::DATE::VARCHAR AS week,
    count(DISTINCT runner_id) AS signup_count
FROM runners
GROUP BY ALL
