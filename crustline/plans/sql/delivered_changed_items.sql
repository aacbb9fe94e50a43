-- Delivered pairs with exclusions or extras.
SELECT count(*) AS excl_and_extras FROM item_attempt_pairs WHERE delivered AND changed
