-- The mean km/h over the delivered pairs of each runner, order and customer.
SELECT
    runner_id, order_id, customer_id,
    round(round(avg(6000 * distance_km::BIGINT / nullif(duration_min, 0)), 8)) / 100 AS speed
FROM item_attempt_pairs
WHERE delivered
GROUP BY ALL
ORDER BY 1 NULLS FIRST
