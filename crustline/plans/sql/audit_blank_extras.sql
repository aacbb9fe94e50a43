-- Raw pizza rows with blank extras.
SELECT * FROM customer_orders WHERE regexp_full_match(extras, ' *')
