-- The correlation and least-squares line of preparation time on order size.
WITH sizes AS (
    SELECT order_id, count(pizza_id) AS x, min(order_time) AS placed FROM items GROUP BY ALL
),
timed AS (
    SELECT x, date_sub('minute', placed, min(pickup_time)) AS y
    FROM sizes JOIN deliveries USING (order_id)
    GROUP BY order_id, x, placed
)
SELECT
    count(*) AS orders,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS pearson_r,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS minutes_per_pizza,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS base_minutes
FROM timed
WHERE y IS NOT NULL
