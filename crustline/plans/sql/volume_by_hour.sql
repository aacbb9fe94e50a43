-- Pizza rows per hour of the day.
SELECT hour(order_time)::INTEGER AS hour_of_day, count(order_id) AS order_volume
FROM items
GROUP BY ALL
ORDER BY 1 NULLS FIRST
