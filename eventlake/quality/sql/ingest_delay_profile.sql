WITH delays AS (
    SELECT ingested_at::DATE AS ingest_date, device,
           date_diff('second', date_trunc('second', event_time), date_trunc('second', ingested_at)) AS delay
    FROM {{bronze_events}}
)
SELECT ingest_date, device, count(*) AS row_count,
       count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay > 30) AS late_rows,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_seconds,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_seconds,
       max(delay) AS max_seconds
FROM delays
GROUP BY ingest_date, device
