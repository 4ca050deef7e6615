WITH origin AS (
    SELECT max(last_success_end) AS reached, coalesce(reached, date_trunc('minute', min(ingested_at))) AS anchor,
           date_trunc('minute', max(ingested_at)) AS newest, INTERVAL 15 MINUTE AS width
    FROM raw_events LEFT JOIN {{main_checkpoint_end}} ON true
), windows AS (
    SELECT *, time_bucket(width, newest, anchor) AS last_end,
           unnest(range(time_bucket(width, least(anchor, (SELECT min(ingested_at) FROM lake_events)), anchor),
                        time_bucket(width, newest, anchor), width)) AS window_start
    FROM origin
), sides AS (
    SELECT 'before' AS side, ingested_at FROM lake_events
    UNION ALL SELECT 'after', ingested_at FROM raw_events
    UNION ALL SELECT 'missing', ingested_at FROM (FROM {{exportable_events}} EXCEPT ALL FROM lake_events)
    UNION ALL SELECT 'surplus', ingested_at FROM (FROM lake_events EXCEPT ALL FROM {{exportable_events}})
), placed AS (SELECT side, time_bucket(width, ingested_at, anchor) AS window_start FROM sides, origin)
SELECT window_start, window_start + width AS window_end,
       CASE WHEN window_start >= anchor THEN 'exported'
            WHEN bool_or(side IN ('missing', 'surplus')) THEN 'repaired' ELSE 'kept' END AS action,
       count(*) FILTER (side = 'before') AS rows_before, count(*) FILTER (side = 'missing') AS missing_rows,
       count(*) FILTER (side = 'surplus') AS surplus_rows, count(*) FILTER (side = 'after') AS rows_after,
       if(last_end > anchor, last_end, reached) AS checkpoint_end
FROM windows LEFT JOIN placed USING (window_start)
GROUP BY window_start, width, anchor, last_end, reached
