WITH checked AS (
    SELECT *, nullif(concat_ws(',',
               if(event_id IS NULL, 'event_id', NULL), if(event_type IS NULL, 'event_type', NULL),
               if(event_time IS NULL, 'event_time', NULL), if(user_id IS NULL, 'user_id', NULL),
               if(session_id IS NULL, 'session_id', NULL), if(ingested_at IS NULL, 'ingested_at', NULL)
           ), '') AS null_columns
    FROM pending_events
)
SELECT event_id, event_type, date_trunc('second', event_time) AS event_time, user_id, session_id, order_id, product_id,
       quantity, try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price, currency, NULL::VARCHAR AS status,
       payment_method, device, source, date_trunc('second', ingested_at) AS ingested_at, NULL::VARCHAR AS raw_payload,
       if(null_columns IS NULL, 'landed', 'refused') AS outcome, null_columns,
       (SELECT count(*) FROM raw_events) + count(*) FILTER (null_columns IS NULL) OVER () AS landing_rows
FROM checked
