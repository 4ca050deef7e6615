SELECT * FROM {{exportable_events}}
WHERE ingested_at >= (SELECT date_trunc('minute', max(ingested_at)) - INTERVAL 4 MINUTE FROM raw_events)
