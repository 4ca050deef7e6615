WITH periods AS (
    SELECT *, unnest(['hour', 'day', 'week', 'all']) AS grain,
           unnest([date_trunc('hour', event_time), date_trunc('day', event_time), date_trunc('week', event_time),
                   NULL])::TIMESTAMP AS period_start
    FROM {{priced_events}}
)
SELECT grain, period_start,
       count(*) FILTER (event_type = 'page_view') AS page_view_count,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (event_type = 'checkout_started') AS checkout_started_count,
       count(*) FILTER (event_type = 'order_paid') AS order_paid_count,
       coalesce(sum(amount) FILTER (event_type = 'order_paid'), 0) AS gross_revenue,
       count(*) FILTER (event_type = 'order_created') AS created_order_count,
       count(*) FILTER (event_type = 'order_cancelled') AS cancelled_order_count,
       (coalesce(cancelled_order_count * 100000000 // nullif(created_order_count, 0), 0) * 0.00000001)
           ::DECIMAL(18, 8) AS cancellation_rate,
       count(DISTINCT user_id) AS active_users
FROM periods
GROUP BY grain, period_start
