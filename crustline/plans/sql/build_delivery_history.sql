-- Every recorded attempt and every version, each until its order's next version.
WITH versions AS (
    SELECT * EXCLUDE (exact_km, updated_at), updated_at AS valid_from
    FROM delivery_versions
    WHERE update_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY update_id DESC) = 1
)
SELECT *, (
    SELECT min(later.valid_from)
    FROM versions AS later
    WHERE later.order_id = state.order_id
        AND (later.valid_from > state.valid_from OR state.valid_from IS NULL)
) AS valid_to
FROM (SELECT * FROM versions UNION ALL BY NAME SELECT * FROM clean_runner_orders) AS state
