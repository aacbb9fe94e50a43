-- One row per known customer.
WITH marked AS (
    SELECT
        *,
        order_id IN (SELECT order_id FROM deliveries WHERE cancellation IS NULL) AS delivered,
        count(pizza_id) OVER (PARTITION BY customer_id, pizza_id) AS times_ordered
    FROM lossless_items
    WHERE customer_id IS NOT NULL
)
SELECT
    customer_id,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (delivered) AS delivered_orders,
    count(pizza_id) AS pizzas,
    first(pizza_id ORDER BY times_ordered DESC, pizza_id) AS favourite_pizza_id,
    min(order_time) AS first_order_time,
    max(order_time) AS last_order_time,
    count(coalesce(exclusions, extras)) / count(*) AS changed_share
FROM marked
GROUP BY customer_id
