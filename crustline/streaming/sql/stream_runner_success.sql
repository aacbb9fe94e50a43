-- The totals and success rate of each runner who was assigned an order.
SELECT * EXCLUDE (registration_date) FROM runner_success_rate_all WHERE total_orders_assigned > 0
