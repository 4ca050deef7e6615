WITH silver AS {{silver_events}}, viewed AS (
    SELECT session_id, min(event_time) AS viewed_at, first(source ORDER BY event_time, event_id) AS source
    FROM silver WHERE event_type = 'page_view' GROUP BY session_id
), carted AS (
    SELECT session_id, min(event_time) AS carted_at FROM silver JOIN viewed USING (session_id)
    WHERE event_type = 'add_to_cart' AND event_time >= viewed_at GROUP BY session_id
), checked_out AS (
    SELECT session_id, min(event_time) AS checkout_at FROM silver JOIN carted USING (session_id)
    WHERE event_type = 'checkout_started' AND event_time >= carted_at GROUP BY session_id
), paid AS (
    SELECT session_id, min(event_time) AS paid_at FROM silver JOIN checked_out USING (session_id)
    WHERE event_type = 'order_paid' AND event_time >= checkout_at GROUP BY session_id
)
SELECT viewed_at::DATE AS entry_date, source, count(*) AS viewed_sessions, count(carted_at) AS carted_sessions,
       count(checkout_at) AS checkout_sessions, count(paid_at) AS paid_sessions,
       count(paid_at) / count(*) AS conversion_rate
FROM viewed
LEFT JOIN carted USING (session_id) LEFT JOIN checked_out USING (session_id) LEFT JOIN paid USING (session_id)
GROUP BY ALL
