-- Raw pizza rows with the ids of both lists, and the portions that end up on the pizza.
WITH standard AS (
    SELECT pizza_id, list(DISTINCT topping_id) AS recipe FROM build_topping_junction GROUP BY ALL
)
SELECT
    o.*,
    coalesce(excluded.ids, []) AS excluded_ids,
    coalesce(added.ids, []) AS extra_ids,
    list_sort([id FOR id IN coalesce(recipe, []) IF NOT list_contains(excluded_ids, id)]
              || extra_ids) AS topping_ids
FROM customer_orders AS o
LEFT JOIN id_lists AS excluded ON excluded.text = o.exclusions
LEFT JOIN id_lists AS added ON added.text = o.extras
LEFT JOIN standard USING (pizza_id)
