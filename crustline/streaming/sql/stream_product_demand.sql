-- Pizzas per product name and window of seven days.
SELECT
    (order_time::DATE - age::INTEGER)::TIMESTAMP AS window_start, pizza_name,
    count(*) AS pizzas_ordered
FROM (SELECT *, unnest(range(7)) AS age FROM customer_orders JOIN pizza_names USING (pizza_id))
WHERE order_time IS NOT NULL
GROUP BY ALL
