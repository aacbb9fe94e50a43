-- Cancellations per trimmed, lower-case reason.
SELECT
    lower(trim(cancellation, ' ')) AS reason,
    count(*) AS cancellations,
    count(pickup_time) AS after_pickup,
    count(*) / sum(count(*)) OVER () AS share
FROM deliveries
WHERE cancellation IS NOT NULL
GROUP BY reason
