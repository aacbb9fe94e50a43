-- The km/h of each successful attempt.
SELECT
    runner_id, order_id, round(6000 * distance_km::BIGINT / nullif(duration_min, 0)) / 100 AS speed
FROM deliveries
WHERE cancellation IS NULL
