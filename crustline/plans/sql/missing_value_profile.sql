-- How each dirty text column spells a missing value.
WITH gathered AS (
    SELECT 'customer_orders' AS table_name, coalesce(list(COLUMNS('exclusions|extras')), [])
    FROM customer_orders
    UNION ALL BY NAME
    SELECT 'runner_orders' AS table_name,
           coalesce(list(COLUMNS('pickup_time|distance|duration|cancellation')), [])
    FROM runner_orders
)
SELECT
    table_name, column_name,
    len(cells) - list_count(cells) AS real_nulls,
    len([cell FOR cell IN cells IF lower(cell) = 'null']) AS placeholders,
    len([cell FOR cell IN cells IF trim(cell, ' ') = '']) AS blanks,
    list_count(cells) - placeholders - blanks AS other_values,
    list_max([length(cell) FOR cell IN cells])::INTEGER AS longest
FROM (UNPIVOT gathered ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cells)
