-- Delivered pairs per order time, largest first.
SELECT order_time, count(pizza_id) AS pizzas_ordered_successfully
FROM item_attempt_pairs
WHERE delivered
GROUP BY ALL
ORDER BY 2 DESC
