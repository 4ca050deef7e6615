SELECT coalesce({{main_checkpoint_end}}, date_trunc('minute', max(ingested_at)) - INTERVAL 4 MINUTE) AS window_start
FROM raw_events
