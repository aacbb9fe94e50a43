-- Every pair of a pizza and a delivery attempt of its order.
SELECT
    *,
    cancellation IS NULL AS delivered,
    coalesce(exclusions, extras) IS NOT NULL AS changed,
    date_sub('minute', order_time, pickup_time) AS prep_minutes
FROM items JOIN deliveries USING (order_id)
