SELECT time_bucket(INTERVAL 10 MINUTE, broker_time) AS window_start,
       count(*) AS messages,
       count(reason) AS rejected,
       count(reason) / count(*) AS reject_rate,
       count(*) FILTER (reason IS NULL AND msg_key IS DISTINCT FROM event_id) AS wrong_keys,
       count(*) FILTER (reason IS NULL AND known.event_type IS NULL) AS unknown_types,
       count(*) FILTER (reason IS NULL AND ingested_at > event_time + INTERVAL 30 SECOND) AS delayed
FROM {{parsed_messages}} AS parsed
LEFT JOIN {{event_vocabulary}} AS known ON known.event_type = lower(parsed.event_type)
GROUP BY ALL
