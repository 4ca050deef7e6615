WITH all_rows AS (
    SELECT * FROM raw_events UNION ALL SELECT * FROM {{stream_load_landing}}
)
SELECT * FROM (WITH raw_events AS (SELECT * FROM all_rows) SELECT * FROM {{warehouse_full_build}})
