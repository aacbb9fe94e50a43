-- Each updated order's newest version, and all rows of the other orders.
SELECT *, NULL::BIGINT AS update_id
FROM clean_runner_orders ANTI JOIN newest_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at) FROM newest_updates
