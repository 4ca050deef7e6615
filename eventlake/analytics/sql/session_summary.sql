SELECT session_id,
       first(user_id ORDER BY event_time, event_id) AS user_id,
       first(device ORDER BY event_time, event_id) AS device,
       first(source ORDER BY event_time, event_id) AS source,
       min(event_time) AS started_at, max(event_time) AS ended_at,
       last(event_type ORDER BY event_time, event_id) AS last_event_type,
       count(*) AS event_count, count(*) FILTER (event_type = 'page_view') AS page_views,
       count(DISTINCT product_id) FILTER (event_type = 'add_to_cart') AS carted_products,
       coalesce(sum(amount) FILTER (event_type = 'order_paid'), 0) AS gross_revenue
FROM {{priced_events}}
GROUP BY session_id
