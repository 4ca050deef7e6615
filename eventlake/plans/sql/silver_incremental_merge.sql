WITH all_rows AS (
    SELECT * FROM raw_events UNION ALL SELECT * FROM {{stream_load_landing}}
), merged AS (
    WITH raw_events AS (SELECT * FROM all_rows) SELECT * FROM {{silver_events}}
), earlier AS {{silver_events}}
SELECT merged.*,
       CASE WHEN earlier.event_id IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM merged LEFT JOIN earlier ON merged.event_id = earlier.event_id
