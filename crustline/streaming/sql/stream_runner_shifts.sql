-- Runs of a runner's pickups without a pause of more than two hours.
WITH paused AS (
    SELECT
        *,
        pickup_time - INTERVAL 2 HOURS
            > lag(pickup_time) OVER (PARTITION BY runner_id ORDER BY pickup_time) AS after_pause
    FROM deliveries
    WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY runner_id ORDER BY pickup_time) AS n
    FROM paused
)
SELECT
    runner_id, min(pickup_time) AS shift_start, max(pickup_time) AS last_pickup,
    count(*) AS pickups, sum(distance_km)::BIGINT AS total_km
FROM numbered
GROUP BY runner_id, n
