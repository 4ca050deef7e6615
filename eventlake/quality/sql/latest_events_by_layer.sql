WITH layers AS (
    SELECT 'raw' AS layer, * FROM raw_events
    UNION ALL SELECT 'bronze', * FROM {{bronze_events}}
    UNION ALL SELECT 'silver', * FROM {{silver_events}}
)
SELECT layer,
       row_number() OVER (PARTITION BY layer ORDER BY ingested_at DESC, event_id, event_type, event_time DESC)
           ::INTEGER AS place,
       event_id, event_type, event_time, ingested_at
FROM layers
QUALIFY place <= if(layer = 'raw', 10, 5)
