SELECT field_name, field_value, count(*) AS paid_event_count, count(DISTINCT order_id) AS paid_orders,
       sum(amount) AS gross_revenue
FROM {{widened_events}} UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (campaign_id, voucher_code, shipping_city))
WHERE event_type = 'order_paid'
GROUP BY ALL
