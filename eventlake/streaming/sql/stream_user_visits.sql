WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM (SELECT DISTINCT user_id, event_id, event_type, event_time FROM {{bronze_events}})
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM paused
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'order_paid') AS paid_event_count
FROM numbered
GROUP BY user_id, visit
