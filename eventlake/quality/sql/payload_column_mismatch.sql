WITH topic_messages AS (
    SELECT landed, raw_payload AS msg_value FROM raw_events AS landed WHERE raw_payload IS NOT NULL
), compared AS (
    SELECT landed, body IS NULL AS unreadable, {
        'event_id': landed.event_id IS DISTINCT FROM event_id,
        'event_type': landed.event_type IS DISTINCT FROM event_type,
        'event_time': landed.event_time IS DISTINCT FROM event_time,
        'user_id': landed.user_id IS DISTINCT FROM user_id,
        'session_id': landed.session_id IS DISTINCT FROM session_id,
        'order_id': landed.order_id IS DISTINCT FROM order_id,
        'product_id': landed.product_id IS DISTINCT FROM product_id,
        'quantity': landed.quantity IS DISTINCT FROM quantity,
        'price': landed.price IS DISTINCT FROM price,
        'currency': landed.currency IS DISTINCT FROM currency,
        'status': landed.status IS DISTINCT FROM status,
        'payment_method': landed.payment_method IS DISTINCT FROM payment_method,
        'device': landed.device IS DISTINCT FROM device,
        'source': landed.source IS DISTINCT FROM source,
        'ingested_at': landed.ingested_at IS DISTINCT FROM ingested_at,
        'raw_payload': body IS NULL
    } AS differences
    FROM {{parsed_messages}}
)
SELECT landed.event_id AS event_id, landed.ingested_at AS ingested_at, column_name
FROM (
    UNPIVOT (SELECT landed, unreadable, differences.* FROM compared)
    ON COLUMNS(* EXCLUDE (landed, unreadable)) INTO NAME column_name VALUE differs
)
WHERE differs AND unreadable = (column_name = 'raw_payload')
