WITH positions AS (
    SELECT *, max(topic_offset) FILTER (broker_time < TIMESTAMP '2025-03-10 12:00:00')
                  OVER (PARTITION BY topic_partition) AS cut
    FROM {{parsed_messages}}
)
SELECT topic_partition, cut AS committed_offset, max(topic_offset) AS end_offset,
       count(*) FILTER (topic_offset <= cut AND reason IS NULL) AS loaded_rows,
       count(*) FILTER (topic_offset <= cut AND reason IS NOT NULL) AS rejected_rows,
       count(*) FILTER (cut IS NULL OR topic_offset > cut) AS lag_messages
FROM positions
GROUP BY topic_partition, cut
