-- Each product's distinct toppings, by name.
WITH ingredients AS (SELECT DISTINCT * FROM build_topping_junction)
SELECT
    pizza_id,
    (SELECT min(pizza_name) FROM pizza_names AS n WHERE n.pizza_id = p.pizza_id) AS pizza_name,
    count(topping_id) AS topping_count,
    count(topping_id) - count(topping_name) AS unnamed_count,
    coalesce(string_agg(topping_name, ', ' ORDER BY topping_name), '') AS topping_names
FROM (SELECT DISTINCT pizza_id FROM pizza_recipes WHERE pizza_id IS NOT NULL) AS p
LEFT JOIN ingredients USING (pizza_id)
LEFT JOIN named_toppings USING (topping_id)
GROUP BY pizza_id
