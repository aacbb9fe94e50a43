-- Each customer's mean whole kilometres over all pairs.
SELECT customer_id, round(100 * sum(distance_km) / count(distance_km)) / 100 AS avg_distance
FROM item_attempt_pairs
GROUP BY ALL
