-- Every list text that occurs, with the ids that it holds.
SELECT
    text,
    [id FOR id IN [TRY_CAST(TRY_CAST(trim(token, ' ') AS DECIMAL(38, 0)) AS BIGINT)
                   FOR token IN string_split(text, ',')
                   IF regexp_full_match(token, ' *[+-]?\d+(\.\d+)? *')]
     IF id IS NOT NULL] AS ids
FROM (
    SELECT exclusions AS text FROM customer_orders
    UNION SELECT extras FROM customer_orders
    UNION SELECT toppings FROM pizza_recipes
)
