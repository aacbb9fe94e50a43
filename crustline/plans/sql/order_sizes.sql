-- Pizzas per order time, largest first.
SELECT order_time, count(pizza_id) AS pizzas_ordered FROM items GROUP BY ALL ORDER BY 2 DESC
