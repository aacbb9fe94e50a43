-- Ordered pizzas under the standard cleaning, in which a blank list erases both lists.
SELECT
    order_id, customer_id, pizza_id,
    CASE WHEN has_blank OR lower(exclusions) = 'null' THEN NULL ELSE exclusions END AS exclusions,
    CASE WHEN has_blank OR lower(extras) = 'null' THEN NULL ELSE extras END AS extras,
    order_time
FROM (SELECT *, '' IN (trim(exclusions, ' '), trim(extras, ' ')) AS has_blank FROM customer_orders)
