-- Each day's demand and outcomes, with a seven-day total.
SELECT
    order_date,
    count(*) AS orders,
    sum(pizza_count)::BIGINT AS pizzas,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (delivered) AS delivered_orders,
    count(*) FILTER (attempts > 0 AND NOT delivered) AS cancelled_orders,
    count(*) FILTER (attempts = 0) AS unassigned_orders,
    avg(prep_minutes) AS avg_prep_minutes,
    (sum(count(*)) OVER (ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT
        AS orders_last_7_days
FROM build_order_facts
WHERE order_date IS NOT NULL
GROUP BY order_date
