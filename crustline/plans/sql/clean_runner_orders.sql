-- The stored table of cleaned delivery attempts.
SELECT * EXCLUDE (exact_km) FROM deliveries
