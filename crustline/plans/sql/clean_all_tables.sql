-- The rows, nulls and distinct values of each column of the three cleaned tables.
WITH counted AS (
    SELECT 'pizza_toppings_junc' AS table_name,
           [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM build_topping_junction
    UNION ALL BY NAME
    SELECT 'items' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM items
    UNION ALL BY NAME
    SELECT 'deliveries' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM clean_runner_orders
)
SELECT
    table_name, column_name,
    counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
