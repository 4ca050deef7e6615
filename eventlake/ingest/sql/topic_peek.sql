WITH sides AS (
    SELECT *, 'first' AS side, row_number() OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS place
    FROM topic_messages QUALIFY place <= 5
    UNION ALL
    SELECT *, 'last', row_number() OVER (PARTITION BY topic_partition ORDER BY topic_offset DESC) AS place
    FROM topic_messages QUALIFY place = 1
)
SELECT topic_partition, side, place::INTEGER AS place, topic_offset, broker_time, msg_key, msg_value FROM sides
