-- Products that share an order, and their lift.
WITH members AS (
    SELECT
        *, count(*) OVER (PARTITION BY pizza_id) AS holding, count(DISTINCT order_id) OVER () AS n
    FROM (SELECT DISTINCT order_id, pizza_id FROM customer_orders)
    WHERE order_id IS NOT NULL AND pizza_id IS NOT NULL
)
SELECT
    a.pizza_id AS pizza_id_a, b.pizza_id AS pizza_id_b, count(*) AS orders,
    count(*) * any_value(a.n / (a.holding * b.holding)) AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.pizza_id < b.pizza_id
GROUP BY ALL
