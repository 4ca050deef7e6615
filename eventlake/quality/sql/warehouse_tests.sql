WITH bronze AS {{bronze_events}}, silver AS {{silver_events}}, vocabulary AS {{event_vocabulary}},
outcomes (table_name, column_name, test_name, failures, failing_rows) AS (
    SELECT 'bronze_events', 'event_id', 'not_null', count(*), count(*) FROM bronze WHERE event_id IS NULL
    UNION ALL
    SELECT 'bronze_events', 'event_time', 'not_null', count(*), count(*) FROM bronze WHERE event_time IS NULL
    UNION ALL
    SELECT 'bronze_events', 'event_type', 'accepted_values', count(DISTINCT event_type), count(*)
    FROM bronze WHERE event_type NOT IN (SELECT event_type FROM vocabulary)
    UNION ALL
    SELECT 'bronze_events', 'status', 'accepted_values', count(DISTINCT status), count(*)
    FROM bronze WHERE status NOT IN (SELECT fitting_status FROM vocabulary)
    UNION ALL
    SELECT 'silver_events', 'event_id', 'not_null', count(*), count(*) FROM silver WHERE event_id IS NULL
    UNION ALL
    SELECT 'silver_events', 'event_id', 'unique', count(DISTINCT event_id), count(event_id)
    FROM (SELECT event_id FROM silver QUALIFY count(*) OVER (PARTITION BY event_id) > 1)
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM outcomes
