-- The sets of one to four extras on at least one in 200 of the pizzas with extras.
WITH RECURSIVE baskets AS (
    SELECT list_distinct(extra_ids) AS ids FROM items_with_ids WHERE len(extra_ids) > 0
),
subsets AS (
    SELECT ids, []::BIGINT[] AS subset, count(*) OVER () AS n, n AS pizzas FROM baskets
    UNION ALL
    SELECT ids, subset || [id], n, count(*) OVER (PARTITION BY subset, id) AS holding
    FROM (SELECT ids, subset, n, unnest(ids) AS id FROM subsets WHERE len(subset) < 4)
    WHERE len(subset) = 0 OR id > subset[-1]
    QUALIFY 200 * holding >= n
)
SELECT DISTINCT
    array_to_string(subset, ',') AS topping_ids, len(subset)::INTEGER AS set_size,
    pizzas, pizzas / n AS support
FROM subsets
WHERE len(subset) > 0
