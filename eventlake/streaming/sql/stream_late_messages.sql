SELECT topic_partition, topic_offset, event_id, event_time,
       max(event_time) OVER (
           PARTITION BY topic_partition ORDER BY topic_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_before,
       date_diff('second', event_time, newest_before) AS seconds_behind
FROM {{parsed_messages}}
WHERE reason IS NULL
QUALIFY seconds_behind > 30
