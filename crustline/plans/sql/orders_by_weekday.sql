-- Distinct orders per weekday, from Monday.
SELECT
    (isodow(order_time) - 1)::INTEGER AS weekday_number,
    strftime(order_time, '%A') AS day_of_week,
    count(DISTINCT order_id) AS order_volume
FROM customer_orders
WHERE order_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY ALL
ORDER BY weekday_number
