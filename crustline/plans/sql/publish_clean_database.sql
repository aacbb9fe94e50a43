-- The type, rows and nulls of each column of the three cleaned tables and the four lookups.
SELECT
    table_name, column_name,
    CASE WHEN ends_with(column_name, '_id') THEN 'bigint'
         WHEN ends_with(column_name, '_time') THEN 'timestamp_ntz'
         WHEN ends_with(column_name, '_date') THEN 'date'
         WHEN column_name IN ('distance_km', 'duration_min') THEN 'int'
         ELSE 'string' END AS data_type,
    row_count, null_count
FROM (SELECT * FROM clean_all_tables UNION ALL BY NAME SELECT * FROM load_raw_tables)
WHERE table_name NOT IN ('customer_orders', 'runner_orders')
