-- Pizzas and changed pizzas per clock hour.
SELECT
    date_trunc('hour', order_time) AS hour_start,
    count(*) AS order_volume,
    count(coalesce(exclusions, extras)) AS changed_count
FROM items
WHERE order_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY ALL
