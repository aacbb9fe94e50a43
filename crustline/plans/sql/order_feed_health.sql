-- Each day's messages, their copies, and those rejected or received over an hour after ordering.
WITH received AS (
    SELECT
        f.received_at::DATE AS received_date, f.message_id, a.message_id IS NULL AS refused,
        date_sub('minute', a.order_time, a.received_at) AS delay
    FROM order_feed AS f LEFT JOIN accepted_messages AS a ON a.message_id = f.message_id
),
calendar AS (
    SELECT unnest(generate_series(min(received_date), max(received_date), INTERVAL 1 DAY))::DATE
        AS received_date
    FROM received
)
SELECT
    received_date,
    count(DISTINCT message_id) AS messages,
    count(message_id) - count(DISTINCT message_id) AS copies,
    count(DISTINCT message_id) FILTER (refused) AS rejected,
    count(DISTINCT message_id) FILTER (delay > 60) AS late,
    max(delay) AS longest_delay_minutes
FROM calendar LEFT JOIN received USING (received_date)
GROUP BY received_date
