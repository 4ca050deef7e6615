WITH topic_messages AS (
    SELECT ingested_at, raw_payload AS msg_value FROM raw_events
), members AS (
    SELECT ingested_at, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS native_type
    FROM {{message_bodies}}
)
SELECT field_name, json_type, count(*) AS row_count, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       (field_name IN (SELECT unnest(schema_fields).field_name FROM {{latest_event_schema}})) IS TRUE AS declared
FROM members JOIN {{json_type_names}} USING (native_type)
GROUP BY field_name, json_type
