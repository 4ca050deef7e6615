WITH covered AS {{covered_events}}, tagged AS (
    SELECT 'source' AS side, ingested_at FROM covered
    UNION ALL SELECT 'lake', ingested_at FROM lake_events
    UNION ALL SELECT 'missing', ingested_at FROM (FROM covered EXCEPT ALL FROM lake_events)
    UNION ALL SELECT 'surplus', ingested_at FROM (FROM lake_events EXCEPT ALL FROM covered)
)
SELECT time_bucket(INTERVAL 5 MINUTE, ingested_at) AS window_start,
       count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'lake') AS lake_rows,
       count(*) FILTER (side = 'missing') AS missing_rows, count(*) FILTER (side = 'surplus') AS surplus_rows,
       missing_rows + surplus_rows = 0 AS in_sync
FROM tagged
GROUP BY window_start
