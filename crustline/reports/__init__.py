"""Business reports, implemented as DataFrame transformations.

``items`` are cleaned rows of ``customer_orders``, one per pizza. ``deliveries`` are cleaned rows of
``runner_orders``, one per delivery attempt. ``lines`` come from `crustline.operators.order_lines`.
Null grouping keys form their own group unless a report documents otherwise.
"""
