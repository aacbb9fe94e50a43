-- The success rate of every runner in either table.
WITH registered AS (
    SELECT runner_id, min(registration_date) AS registration_date FROM runners GROUP BY ALL
),
worked AS (
    SELECT
        runner_id, count(order_id) AS given, count(order_id) FILTER (cancellation IS NULL) AS done
    FROM deliveries
    GROUP BY ALL
)
SELECT
    runner_id, registration_date,
    coalesce(given, 0) AS total_orders_assigned,
    coalesce(done, 0) AS total_orders_delivered,
    round(10000 * done / nullif(given, 0)) / 100 AS successful_delivery_perc
FROM registered FULL JOIN worked USING (runner_id)
WHERE runner_id IS NOT NULL
