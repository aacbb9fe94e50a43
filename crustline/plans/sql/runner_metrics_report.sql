-- The rows, values, total and maximum of each measure of the thirteen runner reports.
WITH measured AS (
    SELECT 'weekly_signups', 'signup_count', list(signup_count::DOUBLE)
    FROM weekly_signups
    UNION ALL SELECT 'avg_pickup_minutes', 'avg_time_to_pickup', list(avg_time_to_pickup)
    FROM avg_pickup_minutes
    UNION ALL SELECT 'prep_time_by_order_size', 'minute_diff', list(minute_diff)
    FROM prep_time_by_order_size
    UNION ALL SELECT 'order_prep_features', 'order_prep_time', list(order_prep_time)
    FROM order_prep_features
    UNION ALL SELECT 'order_prep_features', 'pizza_count', list(pizza_count)
    FROM order_prep_features
    UNION ALL SELECT 'prep_moments', 'avg_prep_tim', list(avg_prep_tim)
    FROM prep_moments
    UNION ALL SELECT 'prep_moments', 'avg_pizzas_ordered', list(avg_pizzas_ordered)
    FROM prep_moments
    UNION ALL SELECT 'prep_moments', 'stdev', list(stdev)
    FROM prep_moments
    UNION ALL SELECT 'prep_size_correlation', 'pearson_r', list(pearson_r)
    FROM prep_size_correlation
    UNION ALL SELECT 'avg_distance_per_customer', 'avg_distance', list(avg_distance)
    FROM avg_distance_per_customer
    UNION ALL SELECT 'duration_range', 'diff', list(diff)
    FROM duration_range
    UNION ALL SELECT 'delivery_speed', 'speed', list(speed)
    FROM delivery_speed
    UNION ALL SELECT 'delivery_speed_by_customer', 'speed', list(speed)
    FROM delivery_speed_by_customer
    UNION ALL SELECT 'assigned_per_runner', 'total_orders_assigned', list(total_orders_assigned)
    FROM assigned_per_runner
    UNION ALL SELECT 'delivered_per_runner', 'total_orders_delivered', list(total_orders_delivered)
    FROM delivered_per_runner
    UNION ALL SELECT 'runner_success_rate', 'successful_delivery_perc',
                     list(successful_delivery_perc)
    FROM runner_success_rate
)
SELECT
    report, measure, coalesce(len(numbers), 0) AS row_count,
    coalesce(list_count(numbers), 0) AS value_count,
    list_sum(numbers) AS total, list_max(numbers) AS largest
FROM measured AS m (report, measure, numbers)
