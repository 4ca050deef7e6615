WITH widths AS (
    SELECT column_name,
           CASE WHEN column_name LIKE '%_id' THEN 64 WHEN column_name = 'currency' THEN 8 ELSE 32 END AS allowed_bytes
    FROM unnest(['event_id', 'event_type', 'user_id', 'session_id', 'order_id', 'product_id', 'currency',
                 'status', 'payment_method', 'device', 'source']) AS names (column_name)
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_events) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, allowed_bytes, max(strlen(cell))::INTEGER AS max_bytes,
       count(*) FILTER (strlen(cell) > allowed_bytes) AS oversized_rows
FROM widths LEFT JOIN cells USING (column_name)
GROUP BY ALL
