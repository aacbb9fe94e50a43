-- The distinct messages of the order feed whose ids and time are readable or really null.
WITH typed AS (
    SELECT DISTINCT
        *,
        [order_id, customer_id, pizza_id] AS texts,
        [CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN TRY_CAST(text AS BIGINT) END
         FOR text IN texts] AS ids,
        CASE WHEN regexp_full_match(order_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                  AND order_time >= '0001'
             THEN TRY_CAST(order_time AS TIMESTAMP) END AS placed
    FROM order_feed
)
SELECT
    message_id, ids[1] AS order_id, ids[2] AS customer_id, ids[3] AS pizza_id,
    exclusions, extras, placed AS order_time, received_at
FROM typed
WHERE list_count(ids) = list_count(texts) AND (placed IS NULL) = (typed.order_time IS NULL)
