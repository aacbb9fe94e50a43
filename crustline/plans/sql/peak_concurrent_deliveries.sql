-- Each day's greatest number of trips under way at one of its start times.
WITH events AS (
    SELECT
        unnest([pickup_time, pickup_time + to_minutes(duration_min)]) AS instant,
        unnest([1, -1]) AS step
    FROM deliveries
    WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration_min > 0
)
SELECT
    instant::DATE AS pickup_date, count(*) AS trips, max(under_way)::BIGINT AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_time
FROM (SELECT *, sum(step) OVER (ORDER BY instant) AS under_way FROM events)
WHERE step = 1
GROUP BY ALL
