-- The pizzas of delivered orders, each once.
SELECT *
FROM lossless_items
WHERE order_id IN (SELECT order_id FROM deliveries WHERE cancellation IS NULL)
