-- The rows of each base table and the nulls of each of its columns.
WITH counted AS (
    SELECT 'runners' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM runners
    UNION ALL BY NAME
    SELECT 'customer_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM customer_orders
    UNION ALL BY NAME
    SELECT 'runner_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM runner_orders
    UNION ALL BY NAME
    SELECT 'pizza_names' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM pizza_names
    UNION ALL BY NAME
    SELECT 'pizza_recipes' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM pizza_recipes
    UNION ALL BY NAME
    SELECT 'pizza_toppings' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM pizza_toppings
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
