-- The rows, total and maximum of each measure of the thirteen order reports.
WITH measured AS (
    SELECT 'total_items_ordered', 'total_pizzas_ordered', list(total_pizzas_ordered)
    FROM total_items_ordered
    UNION ALL SELECT 'orders_per_customer', 'unique_orders', list(unique_orders)
    FROM orders_per_customer
    UNION ALL SELECT 'delivered_order_count', 'orders_delivered', list(orders_delivered)
    FROM delivered_order_count
    UNION ALL SELECT 'delivered_by_product', 'num_pizzas_delivered', list(num_pizzas_delivered)
    FROM delivered_by_product
    UNION ALL SELECT 'customer_product_mix', 'meat_ordered_count', list(meat_ordered_count)
    FROM customer_product_mix
    UNION ALL SELECT 'customer_product_mix', 'veg_ordered_count', list(veg_ordered_count)
    FROM customer_product_mix
    UNION ALL SELECT 'order_sizes', 'pizzas_ordered', list(pizzas_ordered)
    FROM order_sizes
    UNION ALL SELECT 'delivered_order_sizes', 'pizzas_ordered_successfully',
                     list(pizzas_ordered_successfully)
    FROM delivered_order_sizes
    UNION ALL SELECT 'items_per_customer', 'total_orders', list(total_orders)
    FROM items_per_customer
    UNION ALL SELECT 'changed_items_per_customer', 'changes_count', list(changes_count)
    FROM changed_items_per_customer
    UNION ALL SELECT 'change_breakdown', 'changes_count', list(changes_count)
    FROM change_breakdown
    UNION ALL SELECT 'change_breakdown', 'not_changed_count', list(not_changed_count)
    FROM change_breakdown
    UNION ALL SELECT 'delivered_changed_items', 'excl_and_extras', list(excl_and_extras)
    FROM delivered_changed_items
    UNION ALL SELECT 'volume_by_hour', 'order_volume', list(order_volume)
    FROM volume_by_hour
    UNION ALL SELECT 'volume_by_weekday', 'order_volume', list(order_volume)
    FROM volume_by_weekday
)
SELECT
    report, measure, coalesce(len(numbers), 0) AS row_count,
    list_sum(numbers)::BIGINT AS total, list_max(numbers) AS largest
FROM measured AS m (report, measure, numbers)
