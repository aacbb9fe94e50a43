-- Delivered changes against all the customer's other pizzas.
SELECT customer_id, changes_count, total_orders - changes_count AS not_changed_count
FROM changed_items_per_customer JOIN items_per_customer USING (customer_id)
