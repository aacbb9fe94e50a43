-- Cleaned delivery rows: the stored ones, which have no update_id, and the updates.
WITH stripped AS (
    SELECT
        *,
        trim(replace(distance, 'km', ''), ' ') AS km_text,
        trim(list_reduce(['minutes', 'mins', 'minute'],
                         lambda rest, unit: replace(rest, unit, ''), duration), ' ') AS minute_text
    FROM (SELECT * FROM runner_orders UNION ALL BY NAME SELECT * FROM runner_order_updates)
)
SELECT
    order_id, runner_id,
    CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND pickup_time >= '0001'
         THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
    CASE WHEN regexp_full_match(km_text, '[+-]?\d+(\.\d+)?')
         THEN TRY_CAST(TRY_CAST(km_text AS DECIMAL(18, 0)) AS INTEGER) END AS distance_km,
    CASE WHEN regexp_full_match(minute_text, '[+-]?\d+(\.\d+)?')
         THEN TRY_CAST(TRY_CAST(minute_text AS DECIMAL(18, 0)) AS INTEGER) END AS duration_min,
    CASE WHEN NOT regexp_full_match(cancellation, '(?i)null| *')
         THEN cancellation END AS cancellation,
    CASE WHEN distance_km IS NOT NULL THEN TRY_CAST(km_text AS DECIMAL(18, 8)) END AS exact_km,
    update_id, updated_at
FROM stripped
