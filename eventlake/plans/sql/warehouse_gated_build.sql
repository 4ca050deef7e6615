WITH clean_rows AS (
    SELECT * FROM raw_events
    WHERE lower(event_type) IN (SELECT event_type FROM {{event_vocabulary}})
      AND (status IS NULL OR lower(status) IN (SELECT fitting_status FROM {{event_vocabulary}}))
), clean_build AS (
    WITH raw_events AS (SELECT * FROM clean_rows) SELECT * FROM {{warehouse_full_build}}
), gate AS (
    SELECT count(*)::INTEGER AS failed FROM {{warehouse_tests}} WHERE status = 'fail'
), gated AS (
    SELECT *, CASE WHEN failed = 0 THEN 'built'
                   WHEN table_name = 'dwh.bronze_events' THEN 'failed' ELSE 'skipped' END AS outcome
    FROM {{warehouse_full_build}}, gate
)
SELECT 'all' AS run_name, split_part(table_name, '.', 2) AS table_name, outcome,
       CASE WHEN outcome <> 'skipped' THEN row_count END AS row_count,
       CASE WHEN outcome <> 'skipped' THEN failed END AS failed_tests
FROM gated
UNION ALL
SELECT 'clean', split_part(table_name, '.', 2), 'built', row_count, 0 FROM clean_build
