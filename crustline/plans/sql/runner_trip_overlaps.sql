-- For each trip, the runner's trips under way at its start; summed up per runner.
WITH timed AS (
    SELECT runner_id, pickup_time AS began, pickup_time + to_minutes(duration_min) AS ended
    FROM deliveries
    WHERE cancellation IS NULL AND runner_id IS NOT NULL AND began IS NOT NULL AND duration_min > 0
),
counted AS (
    SELECT runner_id, (
        SELECT count(*) FROM timed AS other
        WHERE other.runner_id = own.runner_id
          AND other.began <= own.began AND own.began < other.ended
    ) AS under_way
    FROM timed AS own
)
SELECT
    runner_id, count(*) AS trips, count(*) FILTER (under_way > 1) AS overlapping_trips,
    max(under_way) AS peak_trips
FROM counted
GROUP BY runner_id
