-- Delivered pizzas with exclusions and extras.
SELECT count(exclusions || extras) AS excl_and_extras FROM delivered_items
