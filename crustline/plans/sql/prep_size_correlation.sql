-- Pearson's r from the rounded moments.
WITH centred AS (
    SELECT (order_prep_time - avg_prep_tim) * (pizza_count - avg_pizzas_ordered) AS term, stdev
    FROM order_prep_features JOIN prep_moments ON order_prep_time IS NOT NULL
)
SELECT round(round(100 * sum(term) / nullif(max(stdev) * (count(*) - 1), 0), 8)) / 100 AS pearson_r
FROM centred
