WITH placed AS (
    SELECT DISTINCT event_id, event_type, event_time,
           date_trunc('minute', event_time) - to_minutes(back) AS window_start
    FROM {{bronze_events}}, range(5) AS steps (back)
    WHERE event_type IN ('order_created', 'order_cancelled')
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) FILTER (event_type = 'order_created') AS created_order_count,
       count(*) FILTER (event_type = 'order_cancelled') AS cancelled_order_count,
       (coalesce(cancelled_order_count * 100000000 // nullif(created_order_count, 0), 0) * 0.00000001)
           ::DECIMAL(18, 8) AS cancellation_rate,
       cancelled_order_count >= 3 AND cancelled_order_count * 2 > created_order_count AS alert
FROM placed
GROUP BY window_start
