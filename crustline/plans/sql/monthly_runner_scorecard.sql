-- Each runner's figures and rank for each month.
SELECT
    runner_id,
    date_trunc('month', pickup_time)::DATE AS pickup_month,
    count(*) AS deliveries,
    sum(distance_km)::BIGINT AS total_km,
    60 * sum(distance_km) FILTER (distance_km > 0 AND duration_min > 0)
        / sum(duration_min) FILTER (distance_km > 0 AND duration_min > 0) AS avg_speed,
    median(duration_min::DOUBLE) AS median_duration,
    rank() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC) AS month_rank
FROM deliveries
WHERE cancellation IS NULL AND runner_id IS NOT NULL AND pickup_time IS NOT NULL
GROUP BY runner_id, pickup_month
