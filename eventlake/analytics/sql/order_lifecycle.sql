SELECT order_id, first(user_id ORDER BY event_time, event_id) AS user_id,
       min(event_time) FILTER (event_type = 'order_created') AS created_at,
       min(event_time) FILTER (event_type = 'order_paid') AS paid_at,
       min(event_time) FILTER (event_type = 'order_cancelled') AS cancelled_at,
       coalesce(sum(amount) FILTER (event_type = 'order_created'), 0) AS created_amount,
       coalesce(sum(amount) FILTER (event_type = 'order_paid'), 0) AS paid_amount,
       CASE WHEN cancelled_at IS NOT NULL THEN 'cancelled' WHEN paid_at IS NOT NULL THEN 'paid' ELSE 'open' END
           AS order_state,
       (created_at IS NULL OR created_at > paid_at OR created_at > cancelled_at) IS TRUE AS out_of_sequence
FROM {{priced_events}}
WHERE event_type IN ('order_created', 'order_paid', 'order_cancelled') AND order_id IS NOT NULL
GROUP BY order_id
