-- Each runner's totals after all updates.
SELECT
    runner_id,
    count(*) AS total_orders_assigned,
    count(*) - count(cancellation) AS total_orders_delivered,
    round(10000 * total_orders_delivered / total_orders_assigned) / 100 AS successful_delivery_perc
FROM merge_runner_order_updates
WHERE runner_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY runner_id
