-- The longest duration less the shortest.
SELECT max(duration_min)::BIGINT - min(duration_min) AS diff FROM deliveries
