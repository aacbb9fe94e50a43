-- One name for each topping id.
SELECT topping_id, min(topping_name) AS topping_name FROM pizza_toppings GROUP BY ALL
