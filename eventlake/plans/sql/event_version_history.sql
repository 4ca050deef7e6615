WITH states AS (
    SELECT *, (event_type, event_time, user_id, session_id, order_id, product_id, quantity, price, currency, status,
               payment_method, device, source) AS content
    FROM {{ranked_deliveries}}
    QUALIFY preference = min(preference) OVER (PARTITION BY event_id, ingested_at)
), openings AS (
    SELECT * FROM states QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY event_id ORDER BY ingested_at)
)
SELECT event_id, row_number() OVER life AS version_number, event_type, event_time, user_id, session_id, order_id,
       product_id, quantity, price, currency, status, payment_method, device, source,
       ingested_at AS valid_from, lead(ingested_at) OVER life AS valid_to
FROM openings
WINDOW life AS (PARTITION BY event_id ORDER BY ingested_at)
