-- Raw delivery rows with a blank cancellation.
SELECT * FROM runner_orders WHERE regexp_full_match(cancellation, ' *')
