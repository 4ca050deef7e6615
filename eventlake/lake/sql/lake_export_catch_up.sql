WITH windows AS (
    SELECT unnest(generate_series(
        coalesce({{main_checkpoint_end}}, date_trunc('minute', min(ingested_at))),
        date_trunc('minute', max(ingested_at)) - INTERVAL 5 MINUTE,
        INTERVAL 5 MINUTE
    )) AS window_start
    FROM raw_events
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(ingested_at) AS row_count,
       ((SELECT count(*) FROM lake_events) + sum(count(ingested_at)) OVER (ORDER BY window_start))::BIGINT
           AS lake_rows
FROM windows LEFT JOIN raw_events ON ingested_at >= window_start AND ingested_at < window_start + INTERVAL 5 MINUTE
GROUP BY window_start
