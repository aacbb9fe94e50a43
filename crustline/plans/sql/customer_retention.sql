-- The customers of each first month who order in each month.
WITH cohorts AS (
    SELECT
        customer_id,
        date_trunc('month', min(order_time))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    cohort_month, date_trunc('month', order_time)::DATE AS order_month,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retained_share
FROM customer_orders JOIN cohorts USING (customer_id)
WHERE order_time IS NOT NULL
GROUP BY cohort_month, order_month, cohort_size
