-- The second build sees the tables without the erased users under the same names.
WITH erased(user_id) AS (VALUES ('user_7'), ('user_101'), ('user_125'), ('user_99')),
landed AS (FROM raw_events ANTI JOIN erased USING (user_id)),
exported AS (FROM lake_events ANTI JOIN erased USING (user_id)),
both_builds AS (
    SELECT *, 1 AS earlier, 0 AS later FROM {{stored_rows}}
    UNION ALL
    SELECT *, 0, 1 FROM (WITH raw_events AS (FROM landed), lake_events AS (FROM exported) FROM {{stored_rows}})
    UNION ALL
    SELECT unnest(['ods.raw_ecommerce_events', 'lakehouse.raw_events', 'dwh.bronze_events', 'dwh.silver_events',
                   'analytics.gold_revenue_per_minute', 'analytics.gold_order_cancellation_rate',
                   'analytics.gold_conversion_funnel']), NULL, 0, 0
),
copies AS (SELECT table_name, sum(earlier) AS earlier, sum(later) AS later FROM both_builds GROUP BY table_name, content)
SELECT table_name, sum(earlier)::BIGINT AS rows_before, sum(greatest(earlier - later, 0))::BIGINT AS removed_rows,
       sum(greatest(later - earlier, 0))::BIGINT AS added_rows, sum(later)::BIGINT AS rows_after
FROM copies GROUP BY table_name
