SELECT * REPLACE (
    lower(event_type) AS event_type, lower(status) AS status, lower(payment_method) AS payment_method,
    lower(device) AS device, lower(source) AS source, upper(currency) AS currency,
    nullif(order_id, '') AS order_id, nullif(product_id, '') AS product_id
)
FROM raw_events
