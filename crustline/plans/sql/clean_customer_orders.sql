-- The stored table of cleaned pizzas.
SELECT * FROM items
