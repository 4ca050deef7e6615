SELECT covered.*, NOT in_sync AS repaired
FROM {{covered_events}} AS covered
JOIN {{lake_reconciliation}} ON window_start = time_bucket(INTERVAL 5 MINUTE, ingested_at)
