-- One row for each readable token of each recipe.
SELECT pizza_id, unnest(ids) AS topping_id FROM pizza_recipes JOIN id_lists ON text = toppings
