-- The all-digit tokens of all lists, with their positions.
WITH lists AS (
    SELECT 'toppings' AS list_name, pizza_id AS owner_id, toppings AS text FROM pizza_recipes
    UNION ALL SELECT 'exclusions', order_id, exclusions FROM customer_orders
    UNION ALL SELECT 'extras', order_id, extras FROM customer_orders
),
tokens AS (
    SELECT
        list_name, owner_id,
        generate_subscripts(string_split(text, ','), 1)::INTEGER AS position,
        unnest(string_split(text, ',')) AS token
    FROM lists
)
SELECT list_name, owner_id, position, TRY_CAST(token AS BIGINT) AS topping_id
FROM tokens
WHERE regexp_full_match(token, ' *\d+ *') AND topping_id IS NOT NULL
