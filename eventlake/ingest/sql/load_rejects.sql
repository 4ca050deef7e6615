SELECT topic_partition, topic_offset, msg_key, msg_value, reason, bad_fields
FROM {{parsed_messages}}
WHERE reason IS NOT NULL
