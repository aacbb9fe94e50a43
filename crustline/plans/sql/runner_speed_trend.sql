-- Each runner's mean speed and its change per day.
SELECT
    runner_id, count(*) AS deliveries, avg(kmh) AS avg_speed,
    CASE WHEN min(day) < max(day) THEN regr_slope(kmh, day) END AS speed_change_per_day
FROM (SELECT *, pickup_time::DATE - DATE '2024-01-01' AS day FROM measured_trips)
WHERE day IS NOT NULL
GROUP BY runner_id
