-- Delivered pairs per product name.
SELECT pizza_name, count(*) AS num_pizzas_delivered
FROM item_attempt_pairs JOIN pizza_names USING (pizza_id)
WHERE delivered
GROUP BY ALL
