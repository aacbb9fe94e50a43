-- The success rates of the known runners who have a successful attempt.
SELECT runner_id, successful_delivery_perc
FROM runner_success_rate_all SEMI JOIN delivered_per_runner USING (runner_id)
