-- Each customer's delivered pairs with a changed pizza.
SELECT customer_id, count(*) FILTER (changed) AS changes_count
FROM item_attempt_pairs
WHERE delivered
GROUP BY ALL
