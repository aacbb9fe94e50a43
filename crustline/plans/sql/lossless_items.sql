-- Ordered pizzas with each list cleaned on its own.
SELECT * REPLACE (
    CASE WHEN NOT regexp_full_match(exclusions, '(?i)null| *') THEN exclusions END AS exclusions,
    CASE WHEN NOT regexp_full_match(extras, '(?i)null| *') THEN extras END AS extras
)
FROM customer_orders
