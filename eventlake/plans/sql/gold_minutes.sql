-- All gold figures for each minute with an event.
SELECT *,
       (coalesce(cancelled_order_count * 100000000 // nullif(created_order_count, 0), 0) * 0.00000001)
           ::DECIMAL(18, 8) AS cancellation_rate
FROM (
    SELECT date_trunc('minute', event_time) AS metric_minute,
           count(*) FILTER (event_type = 'page_view') AS page_view_count,
           count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count,
           count(*) FILTER (event_type = 'checkout_started') AS checkout_started_count,
           count(*) FILTER (event_type = 'order_paid') AS order_paid_count,
           coalesce(sum(amount) FILTER (event_type = 'order_paid'), 0) AS gross_revenue,
           count(*) FILTER (event_type = 'order_created') AS created_order_count,
           count(*) FILTER (event_type = 'order_cancelled') AS cancelled_order_count
    FROM {{priced_events}}
    GROUP BY ALL
)
