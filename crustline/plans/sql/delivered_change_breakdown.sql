-- Each customer's delivered pizzas, changed and unchanged.
SELECT
    customer_id,
    count(coalesce(exclusions, extras)) AS changes_count,
    count(*) - changes_count AS not_changed_count
FROM delivered_items
GROUP BY customer_id
