-- The orders that were neither picked up within 30 minutes nor cancelled.
WITH placed AS (SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY ALL),
tried AS (
    SELECT order_id, min(pickup_time) AS first_pickup, count(*) = count(cancellation) AS cancelled
    FROM deliveries
    GROUP BY ALL
)
SELECT
    order_id, order_time, first_pickup,
    CASE WHEN first_pickup IS NULL THEN 'no_pickup' ELSE 'late_pickup' END AS status
FROM placed LEFT JOIN tried USING (order_id)
WHERE order_id IS NOT NULL AND order_time IS NOT NULL AND cancelled IS NOT TRUE
  AND (first_pickup IS NULL OR first_pickup > order_time + INTERVAL 30 MINUTES)
