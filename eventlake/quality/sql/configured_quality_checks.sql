WITH silver AS (FROM {{silver_events}}), tests(table_name, column_name, check_name, observed) AS (
    SELECT 'silver_events', 'currency', 'not_null', count(*) - count(currency) FROM silver
    UNION ALL SELECT 'lake_events', 'user_id', 'not_null', count(*) - count(user_id) FROM lake_events
    UNION ALL SELECT 'lake_events', 'event_id', 'unique', count(event_id)
              FROM (SELECT event_id FROM lake_events GROUP BY event_id HAVING count(*) > 1)
    UNION ALL SELECT 'gold_revenue_per_minute', 'metric_minute', 'unique', count(metric_minute)
              FROM (SELECT metric_minute FROM {{gold_revenue_per_minute}} GROUP BY metric_minute HAVING count(*) > 1)
    UNION ALL SELECT 'raw_events', 'device', 'accepted_values', count(DISTINCT device)
              FROM raw_events WHERE device NOT IN ('web', 'ios', 'android')
    UNION ALL SELECT 'silver_events', 'currency', 'accepted_values', count(DISTINCT currency)
              FROM silver WHERE currency NOT IN ('USD', 'EUR')
), stamps(table_name, newest, warn_after, error_after) AS (
    SELECT 'raw_events', max(ingested_at), 10, 60 FROM raw_events
    UNION ALL SELECT 'lake_events', max(ingested_at), 5760, 10080 FROM lake_events
)
SELECT *, if(observed = 0, 'pass', 'fail') AS status FROM tests
UNION ALL
SELECT table_name, 'ingested_at', 'freshness', date_diff('second', newest, TIMESTAMP '2025-03-10 00:15:00') AS age,
       CASE WHEN age <= 60 * warn_after THEN 'pass' WHEN age <= 60 * error_after THEN 'warn' ELSE 'error' END
FROM stamps
