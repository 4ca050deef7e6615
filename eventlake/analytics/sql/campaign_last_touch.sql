WITH silver AS {{widened_events}}
SELECT paid.event_id, paid.user_id, paid.amount, touch.campaign_id, touch.event_time AS touched_at
FROM silver AS paid
LEFT JOIN silver AS touch
    ON touch.event_type = 'page_view' AND touch.campaign_id <> '' AND touch.user_id = paid.user_id
   AND touch.event_time BETWEEN paid.event_time - INTERVAL 7 DAY AND paid.event_time
WHERE paid.event_type = 'order_paid'
QUALIFY row_number() OVER (PARTITION BY paid.event_id ORDER BY touch.event_time DESC, touch.event_id DESC) = 1
