SELECT metric_minute, created_order_count, cancelled_order_count, cancellation_rate
FROM {{gold_minutes}}
WHERE created_order_count + cancelled_order_count > 0
