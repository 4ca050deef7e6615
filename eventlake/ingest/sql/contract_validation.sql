WITH fields AS (
    SELECT field.* FROM (SELECT unnest(schema_fields) AS field FROM {{latest_event_schema}})
    WHERE field.field_name IS NOT NULL AND field.field_type IN ('string', 'enum', 'int', 'double')
), members AS (
    SELECT *, coalesce(json_type(body, field_name), 'NULL') AS found, body ->> field_name AS text
    FROM {{message_bodies}}, fields
    WHERE body IS NOT NULL
)
SELECT topic_partition, topic_offset, field_name,
       CASE WHEN found = 'NULL' THEN if(is_nullable, NULL, 'missing')
            WHEN field_type IN ('string', 'enum') AND found <> 'VARCHAR' THEN 'wrong_type'
            WHEN field_type = 'double' AND found NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'wrong_type'
            WHEN field_type = 'int' AND (found NOT IN ('BIGINT', 'UBIGINT') OR try_cast(text AS INTEGER) IS NULL)
                THEN 'wrong_type'
            WHEN field_type = 'enum' AND list_contains(symbols, text) IS NOT TRUE THEN 'not_in_enum'
       END AS violation
FROM members
WHERE violation IS NOT NULL
UNION ALL
SELECT topic_partition, topic_offset, '$', 'not_object' FROM {{message_bodies}} WHERE body IS NULL
