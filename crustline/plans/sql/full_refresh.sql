-- The headline figures of a whole run.
WITH table_sizes AS (SELECT DISTINCT table_name, row_count FROM load_raw_tables)
SELECT
    (SELECT sum(row_count)::BIGINT FROM table_sizes) AS raw_rows,
    (SELECT count(*) FROM build_topping_junction) AS junction_rows,
    (SELECT * FROM total_items_ordered) AS total_pizzas_ordered,
    (SELECT * FROM delivered_order_count) AS orders_delivered,
    (SELECT * FROM delivered_changed_items) AS excl_and_extras,
    (SELECT * FROM duration_range) AS diff,
    (SELECT * FROM prep_size_correlation) AS pearson_r
