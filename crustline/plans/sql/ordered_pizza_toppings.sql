-- The portions on each ordered pizza.
SELECT order_id, customer_id, pizza_id, topping_ids, len(topping_ids)::INTEGER AS portions
FROM items_with_ids
