-- Both means and the product of both deviations, each to two places.
SELECT round(round(100 * COLUMNS(*), 8)) / 100
FROM (
    SELECT
        avg(order_prep_time) AS avg_prep_tim,
        avg(pizza_count) AS avg_pizzas_ordered,
        sqrt(var_samp(order_prep_time) * var_samp(pizza_count)) AS stdev
    FROM order_prep_features
)
