-- The stored pizzas and those of the accepted messages.
SELECT * FROM customer_orders
UNION ALL BY NAME
SELECT * EXCLUDE (message_id, received_at) FROM accepted_messages
