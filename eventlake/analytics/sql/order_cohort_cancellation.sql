WITH creations AS (
    SELECT order_id, first(payment_method ORDER BY event_time, event_id) AS payment_method
    FROM {{silver_events}}
    WHERE event_type = 'order_created'
    GROUP BY order_id
)
SELECT created_at::DATE AS created_date, payment_method, count(*) AS created_orders,
       count(paid_at) AS paid_orders, count(cancelled_at) AS cancelled_orders,
       count(*) FILTER (cancelled_at <= created_at + INTERVAL 60 MINUTE) AS cancelled_within_hour,
       count(cancelled_at) / count(*) AS cancelled_share
FROM {{order_lifecycle}} JOIN creations USING (order_id)
GROUP BY ALL
