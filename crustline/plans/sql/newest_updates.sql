-- The cleaned, newest update of each order.
SELECT * EXCLUDE (exact_km)
FROM delivery_versions
WHERE update_id IS NOT NULL AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
