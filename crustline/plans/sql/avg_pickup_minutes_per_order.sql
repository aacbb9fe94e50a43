-- Each runner's mean wait, with every order counted once.
WITH waits AS (
    SELECT runner_id, date_sub('minute', min(order_time), min(pickup_time)) AS waited
    FROM item_attempt_pairs
    GROUP BY runner_id, order_id
)
SELECT
    runner_id, count(*) AS orders, round(100 * sum(waited) / count(*)) / 100 AS avg_time_to_pickup
FROM waits
WHERE runner_id IS NOT NULL AND waited IS NOT NULL
GROUP BY ALL
