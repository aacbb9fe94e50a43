-- The attempts without a cancellation.
SELECT count(*) - count(cancellation) AS orders_delivered FROM deliveries
