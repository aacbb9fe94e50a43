-- Each runner's attempts with an order id.
SELECT runner_id, count(order_id) AS total_orders_assigned FROM deliveries GROUP BY ALL
