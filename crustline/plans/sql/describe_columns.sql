-- The columns of the base tables, with the Spark names of their types.
SELECT
    table_name, column_name,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type)
    END AS data_type
FROM duckdb_columns()
WHERE table_name IN ('runners', 'customer_orders', 'runner_orders',
                     'pizza_names', 'pizza_recipes', 'pizza_toppings')
