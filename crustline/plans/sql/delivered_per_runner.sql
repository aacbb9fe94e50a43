-- Each runner's successful attempts with an order id.
SELECT runner_id, count(order_id) AS total_orders_delivered
FROM deliveries
WHERE cancellation IS NULL
GROUP BY ALL
