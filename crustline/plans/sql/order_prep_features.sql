-- Each order's mean wait and pizzas, over its pairs with a pickup.
SELECT avg(prep_minutes) AS order_prep_time, count(pizza_id) AS pizza_count, order_id
FROM item_attempt_pairs
WHERE pickup_time IS NOT NULL
GROUP BY ALL
