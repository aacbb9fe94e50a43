-- The rows that name a pizza.
SELECT count(*) FILTER (pizza_id IS NOT NULL) AS total_pizzas_ordered FROM items
