-- Each customer's mean unrounded distance, with every trip counted once.
SELECT
    customer_id, count(*) AS trips,
    round((100 * sum(exact_km))::DOUBLE / count(*)) / 100 AS avg_distance
FROM (SELECT DISTINCT order_id, customer_id FROM customer_orders) JOIN deliveries USING (order_id)
WHERE customer_id IS NOT NULL AND exact_km IS NOT NULL
GROUP BY ALL
