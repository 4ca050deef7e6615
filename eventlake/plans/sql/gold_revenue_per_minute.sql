SELECT metric_minute, order_paid_count AS paid_event_count, gross_revenue
FROM {{gold_minutes}}
WHERE order_paid_count > 0
