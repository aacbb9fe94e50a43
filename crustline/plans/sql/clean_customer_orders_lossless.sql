-- Pizzas with each list cleaned on its own, marked where the standard cleaning loses a list.
SELECT
    order_id, customer_id, pizza_id, kept[1] AS exclusions, kept[2] AS extras, order_time,
    coalesce(has_blank, false) AND list_count(kept) > 0 AS rescued
FROM (
    SELECT
        *,
        '' IN (trim(exclusions, ' '), trim(extras, ' ')) AS has_blank,
        [CASE WHEN NOT regexp_full_match(text, '(?i)null| *') THEN text END
         FOR text IN [exclusions, extras]] AS kept
    FROM customer_orders
)
