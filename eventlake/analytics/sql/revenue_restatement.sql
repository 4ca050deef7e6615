WITH views AS (
    SELECT *, preference = 1 AS is_final,
           preference = (
               SELECT min(known.preference) FROM {{ranked_deliveries}} AS known
               WHERE known.event_id = delivery.event_id AND known.ingested_at::DATE <= delivery.event_time::DATE
           ) AS is_closing
    FROM {{ranked_deliveries}} AS delivery
    WHERE event_type = 'order_paid'
)
SELECT event_time::DATE AS event_date,
       count(*) FILTER (is_closing) AS closing_events, coalesce(sum(amount) FILTER (is_closing), 0) AS closing_revenue,
       count(*) FILTER (is_final) AS final_events, coalesce(sum(amount) FILTER (is_final), 0) AS final_revenue,
       final_revenue - closing_revenue AS restated_by
FROM views
WHERE is_closing OR is_final
GROUP BY event_date
