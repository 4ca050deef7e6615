-- The ingestion times of both tables that can be exported.
SELECT 'dwh.bronze_events' AS stamped_table, ingested_at FROM raw_events
UNION ALL
SELECT 'dwh.silver_events', ingested_at FROM {{silver_events}}
