WITH numbers AS (
    SELECT *, unnest(['quantity', 'price']) AS column_name, unnest([quantity IS NULL, price IS NULL]) AS nulled
    FROM {{parsed_messages}}
    WHERE reason IS NULL
)
SELECT topic_partition, topic_offset, column_name, event_id, lower(event_type) AS event_type, json_type
FROM numbers JOIN {{json_type_names}} ON native_type = json_type(body, column_name)
WHERE nulled AND json_type <> 'null'
