-- Every row of the landing table, the lake and the layers, as text.
SELECT 'ods.raw_ecommerce_events' AS table_name, to_json(t)::VARCHAR AS content FROM raw_events t
UNION ALL SELECT 'lakehouse.raw_events', to_json(t) FROM lake_events t
UNION ALL SELECT 'dwh.bronze_events', to_json(t) FROM {{bronze_events}} t
UNION ALL SELECT 'dwh.silver_events', to_json(t) FROM {{silver_events}} t
UNION ALL SELECT 'analytics.gold_revenue_per_minute', to_json(t) FROM {{gold_revenue_per_minute}} t
UNION ALL SELECT 'analytics.gold_order_cancellation_rate', to_json(t) FROM {{gold_order_cancellation_rate}} t
UNION ALL SELECT 'analytics.gold_conversion_funnel', to_json(t) FROM {{gold_conversion_funnel}} t
