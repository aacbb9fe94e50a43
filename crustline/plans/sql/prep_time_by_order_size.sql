-- The mean preparation time per order size. The inner rounding removes floating-point noise.
SELECT
    pizza_count AS pizzas_in_order,
    round(round(100 * avg(order_prep_time), 8)) / 100 AS minute_diff
FROM order_prep_features
GROUP BY ALL
