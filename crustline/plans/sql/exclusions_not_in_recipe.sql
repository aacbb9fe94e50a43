-- Excluded toppings that the product's recipe does not hold.
SELECT pizza_id, topping_id, count(*) AS pizzas, topping_name
FROM (SELECT pizza_id, unnest(list_distinct(excluded_ids)) AS topping_id FROM items_with_ids)
ANTI JOIN build_topping_junction USING (pizza_id, topping_id)
LEFT JOIN named_toppings USING (topping_id)
WHERE pizza_id IS NOT NULL
GROUP BY ALL
