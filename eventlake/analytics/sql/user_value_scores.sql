SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_paid_at) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY paid_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY gross_revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM (
    SELECT user_id, max(event_time) AS last_paid_at, count(DISTINCT order_id) AS paid_orders,
           sum(amount) AS gross_revenue
    FROM {{priced_events}}
    WHERE event_type = 'order_paid'
    GROUP BY user_id
)
