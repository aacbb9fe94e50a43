-- The cleaned pizzas in customer order.
SELECT * FROM items ORDER BY customer_id NULLS FIRST
