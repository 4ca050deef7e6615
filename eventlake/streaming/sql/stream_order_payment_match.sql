WITH bronze AS {{bronze_events}}, matches AS (
    SELECT created.order_id, created.event_time AS created_at, min(paid.event_time) AS paid_at
    FROM bronze AS created
    LEFT JOIN bronze AS paid
        ON paid.event_type = 'order_paid' AND paid.order_id = created.order_id
       AND paid.event_time BETWEEN created.event_time AND created.event_time + INTERVAL 60 MINUTE
    WHERE created.event_type = 'order_created' AND created.order_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN paid_at IS NOT NULL THEN 'paid'
               WHEN (SELECT max(event_time) FROM bronze) > created_at + INTERVAL 60 MINUTE THEN 'overdue'
               ELSE 'waiting' END AS match_state
FROM matches
