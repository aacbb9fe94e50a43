-- The pairs of a pizza and a pickup up to 90 minutes later.
SELECT order_id, runner_id, pizza_id, order_time, pickup_time, prep_minutes AS minute_diff
FROM item_attempt_pairs
WHERE pickup_time BETWEEN order_time AND order_time + INTERVAL 90 MINUTES
