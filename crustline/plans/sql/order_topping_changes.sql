-- Every id in a pizza's lists, with its name.
WITH changes AS (
    SELECT *, 'exclusion' AS change_type, unnest(excluded_ids) AS topping_id FROM items_with_ids
    UNION ALL SELECT *, 'extra', unnest(extra_ids) FROM items_with_ids
)
SELECT order_id, customer_id, pizza_id, change_type, topping_id, topping_name
FROM changes LEFT JOIN named_toppings USING (topping_id)
