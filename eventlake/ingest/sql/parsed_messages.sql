-- Messages with their leniently typed event columns, and the reason why they cannot land, if any.
WITH typed AS (
    SELECT *,
           body ->> 'event_id' AS event_id,
           body ->> 'event_type' AS event_type,
           try_strptime(regexp_extract(body ->> 'event_time', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
                        '%Y-%m-%dT%H:%M:%SZ') AS event_time,
           body ->> 'user_id' AS user_id,
           body ->> 'session_id' AS session_id,
           body ->> 'order_id' AS order_id,
           body ->> 'product_id' AS product_id,
           try_cast(regexp_extract(body ->> 'quantity', '^-?\d+$') AS INTEGER) AS quantity,
           try_cast(regexp_extract(body ->> 'price', '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DECIMAL(18, 2)) AS price,
           body ->> 'currency' AS currency,
           body ->> 'status' AS status,
           body ->> 'payment_method' AS payment_method,
           body ->> 'device' AS device,
           body ->> 'source' AS source,
           try_strptime(regexp_extract(body ->> 'ingested_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
                        '%Y-%m-%dT%H:%M:%SZ') AS ingested_at,
           body ->> 'raw_payload' AS raw_payload
    FROM {{message_bodies}}
)
SELECT *,
       CASE WHEN body IS NOT NULL THEN nullif(concat_ws(',',
           if(event_id IS NULL, 'event_id', NULL), if(event_type IS NULL, 'event_type', NULL),
           if(event_time IS NULL, 'event_time', NULL), if(user_id IS NULL, 'user_id', NULL),
           if(session_id IS NULL, 'session_id', NULL), if(ingested_at IS NULL, 'ingested_at', NULL)
       ), '') END AS bad_fields,
       CASE WHEN coalesce(msg_value, '') = '' THEN 'no_value'
            WHEN body IS NULL THEN 'not_object'
            WHEN bad_fields IS NOT NULL THEN 'required_field' END AS reason
FROM typed
