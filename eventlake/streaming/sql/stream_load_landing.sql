SELECT event_id, event_type, event_time, user_id, session_id, order_id, product_id, quantity, price,
       currency, status, payment_method, device, source, ingested_at, raw_payload
FROM {{parsed_messages}}
WHERE reason IS NULL
