-- The measures of all 26 standard reports. Those of the order reports are counts, and never null.
SELECT report, measure, row_count, value_count, total, largest FROM runner_metrics_report
UNION ALL
SELECT report, measure, row_count, row_count, total::DOUBLE, largest::DOUBLE
FROM order_metrics_report
