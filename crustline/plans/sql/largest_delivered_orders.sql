-- The delivered orders with the most pizzas.
SELECT order_id, count(pizza_id) AS pizza_count
FROM delivered_items
GROUP BY order_id
QUALIFY pizza_count = max(pizza_count) OVER ()
