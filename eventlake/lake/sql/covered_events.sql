-- What the lake should hold between its first window and its last.
SELECT * FROM {{exportable_events}}
WHERE time_bucket(INTERVAL 5 MINUTE, ingested_at)
    BETWEEN (SELECT time_bucket(INTERVAL 5 MINUTE, min(ingested_at)) FROM lake_events)
        AND (SELECT max(ingested_at) FROM lake_events)
