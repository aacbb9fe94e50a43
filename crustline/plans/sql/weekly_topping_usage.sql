-- Portions on delivered pizzas per week and topping.
WITH used AS (
    SELECT date_trunc('week', order_time)::DATE::VARCHAR AS week, unnest(topping_ids) AS topping_id
    FROM items_with_ids
    WHERE order_id IN (SELECT order_id FROM deliveries WHERE cancellation IS NULL)
)
SELECT week, topping_id, topping_name, count(*) AS portions
FROM used LEFT JOIN named_toppings USING (topping_id)
GROUP BY ALL
