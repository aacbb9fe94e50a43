-- Each customer's distinct order times.
SELECT customer_id, count(DISTINCT order_time) AS unique_orders FROM items GROUP BY ALL
