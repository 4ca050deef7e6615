WITH all_rows AS (
    SELECT * FROM raw_events UNION ALL SELECT * FROM {{stream_load_landing}}
), refreshed AS (
    WITH raw_events AS (SELECT * FROM all_rows) SELECT * FROM {{gold_metrics}}
)
SELECT metric_minute, metric, coalesce(earlier.figure, 0) AS old_value, coalesce(refreshed.figure, 0) AS new_value
FROM {{gold_metrics}} AS earlier FULL JOIN refreshed USING (metric_minute, metric)
WHERE old_value <> new_value
