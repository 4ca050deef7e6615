SELECT * FROM (
    SELECT 'gold_revenue_per_minute' AS table_name, * FROM {{gold_revenue_per_minute}}
    UNION ALL BY NAME
    SELECT 'gold_order_cancellation_rate' AS table_name, * FROM {{gold_order_cancellation_rate}}
    UNION ALL BY NAME
    SELECT 'gold_conversion_funnel' AS table_name, * FROM {{gold_conversion_funnel}}
)
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY metric_minute DESC) <= 10
