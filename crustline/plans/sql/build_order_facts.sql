-- One row per order, with its best attempt.
WITH placed AS (
    SELECT
        order_id, min(customer_id) AS customer_id, min(order_time) AS order_time,
        min(order_time)::DATE AS order_date, count(pizza_id) AS pizza_count,
        count(coalesce(exclusions, extras)) AS changed_count
    FROM lossless_items
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
best AS (
    SELECT *, cancellation IS NULL AS succeeded, count(*) OVER (PARTITION BY order_id) AS tries
    FROM deliveries
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY succeeded DESC, pickup_time DESC NULLS LAST, runner_id DESC NULLS LAST,
                 distance_km DESC NULLS LAST, duration_min DESC NULLS LAST
    )
)
SELECT
    placed.*, coalesce(tries, 0) AS attempts, coalesce(succeeded, false) AS delivered,
    runner_id, pickup_time, distance_km, duration_min,
    date_sub('minute', order_time, pickup_time) AS prep_minutes
FROM placed LEFT JOIN best USING (order_id)
