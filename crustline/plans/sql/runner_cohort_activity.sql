-- How many of each week's sign-ups deliver in each month.
WITH members AS (
    SELECT
        runner_id,
        date_trunc('week', min(registration_date))::DATE::VARCHAR AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM runners
    WHERE runner_id IS NOT NULL AND registration_date IS NOT NULL
    GROUP BY runner_id
)
SELECT
    cohort_week, date_trunc('month', pickup_time)::DATE AS pickup_month, cohort_size,
    count(DISTINCT runner_id) AS active_runners, count(*) AS deliveries
FROM members JOIN deliveries USING (runner_id)
WHERE cancellation IS NULL AND pickup_time IS NOT NULL
GROUP BY ALL
