SELECT ingested_at::DATE AS ingest_date, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_ids,
       coalesce(sum(strlen(raw_payload)), 0)::BIGINT AS payload_bytes,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM lake_events
GROUP BY ALL
