-- Each runner's mean wait over all pairs.
SELECT runner_id, round(100 * sum(prep_minutes) / count(prep_minutes)) / 100 AS avg_time_to_pickup
FROM item_attempt_pairs
GROUP BY ALL
