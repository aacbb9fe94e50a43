-- Each customer's rows with an order id.
SELECT customer_id, count(order_id) AS total_orders FROM items GROUP BY ALL
