-- The cleaned rows of runner_orders.
SELECT * EXCLUDE (update_id, updated_at) FROM delivery_versions WHERE update_id IS NULL
