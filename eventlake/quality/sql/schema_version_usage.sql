WITH stamps AS (
    SELECT ingested_at::DATE AS ingest_date,
           try_cast(regexp_extract(payload ->> 'schema_id', '^-?\d+$') AS BIGINT) AS schema_id,
           try_cast(regexp_extract(payload ->> 'schema_version', '^-?\d+$') AS BIGINT) AS schema_version,
           count(*) AS row_count
    FROM (SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS payload FROM raw_events)
    GROUP BY ALL
)
SELECT ingest_date, schema_id, schema_version,
       CASE WHEN schema_id IS NULL OR schema_version IS NULL THEN 'unstamped'
            WHEN (schema_id, schema_version) IN (SELECT schema_id, schema_version FROM {{latest_event_schema}})
                THEN 'current'
            WHEN (schema_id, schema_version) IN (
                SELECT schema_id, schema_version FROM schema_registry WHERE subject = 'ecommerce_events-value'
            ) THEN 'outdated'
            WHEN schema_id IN (SELECT schema_id FROM schema_registry) THEN 'mismatched'
            ELSE 'unknown' END AS verdict,
       row_count
FROM stamps
