-- Trips over three times as fast, or under a third as fast, as their runner's median.
SELECT
    runner_id, order_id, hundredths / 100 AS speed, middle / 100 AS median_speed,
    CASE WHEN hundredths > middle THEN 'fast' ELSE 'slow' END AS direction
FROM (
    SELECT
        *,
        round(6000 * distance_km::BIGINT / duration_min) AS hundredths,
        median(hundredths) OVER (PARTITION BY runner_id) AS middle
    FROM measured_trips
)
WHERE hundredths > 3 * middle OR 3 * hundredths < middle
