-- The km/h of each successful attempt, from its unrounded distance.
SELECT
    runner_id, order_id, exact_km::DOUBLE AS exact_km,
    round((6000 * exact_km::DECIMAL(30, 8))::DOUBLE / nullif(duration_min, 0)) / 100 AS speed
FROM deliveries
WHERE cancellation IS NULL
