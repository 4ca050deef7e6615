SELECT * FROM lake_events
UNION ALL
SELECT * EXCLUDE (window_start) FROM {{exportable_events}}, {{next_export_window}}
WHERE ingested_at >= window_start AND ingested_at < window_start + INTERVAL 5 MINUTE
