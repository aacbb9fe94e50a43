-- Toppings ranked by the pizzas on which they were added or left off.
WITH changes AS (
    SELECT
        customer_id, 'exclusion' AS change_type, unnest(list_distinct(excluded_ids)) AS topping_id
    FROM items_with_ids
    UNION ALL SELECT customer_id, 'extra', unnest(list_distinct(extra_ids)) FROM items_with_ids
)
SELECT
    change_type, topping_id, topping_name,
    count(*) AS pizzas,
    count(DISTINCT customer_id) AS customers,
    rank() OVER (PARTITION BY change_type ORDER BY count(*) DESC) AS popularity_rank
FROM changes LEFT JOIN named_toppings USING (topping_id)
GROUP BY change_type, topping_id, topping_name
