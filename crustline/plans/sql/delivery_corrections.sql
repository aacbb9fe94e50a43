-- Per month, the orders whose newest update adds, reassigns, cancels or reinstates them.
WITH compared AS (
    SELECT
        date_trunc('month', u.updated_at)::DATE AS update_month,
        u.cancellation IS NULL AS is_delivered,
        count(d.order_id) AS attempts,
        count(d.order_id) FILTER (d.cancellation IS NULL) AS successes,
        bool_or(d.runner_id <> u.runner_id) AS moved
    FROM newest_updates AS u LEFT JOIN deliveries AS d ON d.order_id = u.order_id
    GROUP BY u.order_id, update_month, is_delivered
)
SELECT
    update_month,
    count(*) AS orders,
    count(*) FILTER (attempts = 0) AS new_orders,
    count(*) FILTER (moved) AS reassigned,
    count(*) FILTER (successes > 0 AND NOT is_delivered) AS cancelled_later,
    count(*) FILTER (attempts > 0 AND successes = 0 AND is_delivered) AS reinstated
FROM compared
GROUP BY update_month
