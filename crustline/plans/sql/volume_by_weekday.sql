-- Pizza rows per weekday, alphabetically.
SELECT strftime(order_time, '%A') AS day_of_week, count(order_id) AS order_volume
FROM items
GROUP BY ALL
ORDER BY 1 NULLS FIRST
