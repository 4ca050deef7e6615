SELECT 'raw' AS layer, ingested_at::DATE AS ingest_date, count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_event_ids
FROM raw_events GROUP BY ROLLUP (ingested_at::DATE)
UNION ALL
SELECT 'bronze', ingested_at::DATE, count(*), count(DISTINCT event_id)
FROM {{bronze_events}} GROUP BY ROLLUP (ingested_at::DATE)
UNION ALL
SELECT 'silver', ingested_at::DATE, count(*), count(DISTINCT event_id)
FROM {{silver_events}} GROUP BY ROLLUP (ingested_at::DATE)
UNION ALL
SELECT 'lake', ingested_at::DATE, count(*), count(DISTINCT event_id)
FROM lake_events GROUP BY ROLLUP (ingested_at::DATE)
