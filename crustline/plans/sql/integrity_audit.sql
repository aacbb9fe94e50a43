-- Broken links, repeated ids and orders whose rows disagree.
SELECT 'item_without_delivery' AS check_name, count(*) AS violations
FROM customer_orders ANTI JOIN runner_orders USING (order_id)
UNION ALL SELECT 'delivery_without_item', count(*)
FROM runner_orders ANTI JOIN customer_orders USING (order_id)
UNION ALL SELECT 'item_without_name', count(*)
FROM customer_orders ANTI JOIN pizza_names USING (pizza_id)
UNION ALL SELECT 'item_without_recipe', count(*)
FROM customer_orders ANTI JOIN pizza_recipes USING (pizza_id)
UNION ALL SELECT 'delivery_without_runner', count(*)
FROM runner_orders ANTI JOIN runners USING (runner_id)
UNION ALL SELECT 'repeated_delivery', count(order_id)
FROM (SELECT order_id FROM runner_orders GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'repeated_runner', count(runner_id)
FROM (SELECT runner_id FROM runners GROUP BY runner_id HAVING count(*) > 1)
UNION ALL SELECT 'repeated_name', count(pizza_id)
FROM (SELECT pizza_id FROM pizza_names GROUP BY pizza_id HAVING count(*) > 1)
UNION ALL SELECT 'inconsistent_order', count(order_id)
FROM (
    SELECT order_id
    FROM customer_orders
    GROUP BY order_id
    HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT order_time) > 1
)
