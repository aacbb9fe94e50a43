-- Successful attempts of known runners with a positive distance and duration.
SELECT *, 60 * distance_km::DOUBLE / duration_min AS kmh
FROM deliveries
WHERE cancellation IS NULL AND runner_id IS NOT NULL AND distance_km > 0 AND duration_min > 0
