SELECT event_time::DATE AS event_date,
       row_number() OVER (PARTITION BY event_time::DATE ORDER BY sum(amount) DESC, product_id)::INTEGER AS place,
       product_id, count(*) AS paid_event_count, sum(coalesce(quantity, 1))::BIGINT AS units,
       sum(amount) AS gross_revenue
FROM {{priced_events}}
WHERE event_type = 'order_paid' AND product_id IS NOT NULL
GROUP BY event_time::DATE, product_id
QUALIFY place <= 10
