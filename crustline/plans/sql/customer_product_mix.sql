-- Each customer's pairs with either flagship, cancelled or not.
SELECT
    customer_id,
    count(*) FILTER (pizza_name = 'Meaty Mammoth') AS meat_ordered_count,
    count(*) FILTER (pizza_name = 'Leafy Lantern') AS veg_ordered_count
FROM item_attempt_pairs JOIN pizza_names USING (pizza_id)
GROUP BY ALL
