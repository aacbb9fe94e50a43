-- What stands before each of a recipe's first nine commas.
SELECT
    pizza_id, n::INTEGER AS n, coalesce(tokens[n], '') AS token,
    regexp_full_match(token, '\d+') AS all_digits, strlen(toppings)::INTEGER AS list_bytes
FROM (
    SELECT *, unnest(range(least(len(tokens), 10))) AS n
    FROM (SELECT *, string_split(toppings, ',') AS tokens FROM pizza_recipes)
    WHERE toppings IS NOT NULL
)
