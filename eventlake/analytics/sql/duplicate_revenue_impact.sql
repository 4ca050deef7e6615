SELECT event_time::DATE AS event_date,
       count(*) AS all_events, sum(amount) AS all_revenue,
       count(*) FILTER (preference = deliveries) AS first_events,
       coalesce(sum(amount) FILTER (preference = deliveries), 0) AS first_revenue,
       count(*) FILTER (preference = 1) AS latest_events,
       coalesce(sum(amount) FILTER (preference = 1), 0) AS latest_revenue
FROM {{ranked_deliveries}}
WHERE event_type = 'order_paid'
GROUP BY event_date
