-- The median minutes from order to door per hour, and the percentage within 45 minutes.
SELECT
    hour(order_time)::INTEGER AS hour_of_day,
    median((prep_minutes + duration_min)::DOUBLE) AS median_minutes,
    count(*) AS orders,
    round(10000 * count(*) FILTER (prep_minutes + duration_min <= 45) / count(*)) / 100
        AS on_time_perc
FROM build_order_facts
WHERE delivered AND prep_minutes >= 0 AND duration_min > 0
GROUP BY ALL
