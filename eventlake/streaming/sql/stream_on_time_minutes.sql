WITH on_time AS (
    SELECT DISTINCT event_id, event_type, event_time, quantity, price, amount
    FROM {{ranked_deliveries}}
    WHERE ingested_at <= event_time + INTERVAL 30 SECOND
)
SELECT date_trunc('minute', event_time) AS metric_minute,
       count(*) FILTER (event_type = 'page_view') AS page_view_count,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (event_type = 'checkout_started') AS checkout_started_count,
       count(*) FILTER (event_type = 'order_paid') AS order_paid_count,
       coalesce(sum(amount) FILTER (event_type = 'order_paid'), 0) AS gross_revenue
FROM on_time
WHERE metric_minute + INTERVAL 90 SECOND <= (SELECT max(ingested_at) FROM raw_events)
GROUP BY ALL
