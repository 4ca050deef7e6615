SELECT 'dwh.bronze_events' AS table_name, count(*) AS row_count, count(*) AS event_count,
       coalesce(sum(amount) FILTER (event_type = 'order_paid'), 0) AS gross_revenue
FROM {{ranked_deliveries}}
UNION ALL
SELECT 'dwh.silver_events', count(*), count(*), coalesce(sum(amount) FILTER (event_type = 'order_paid'), 0)
FROM {{priced_events}}
UNION ALL
SELECT 'analytics.gold_revenue_per_minute', count(*), coalesce(sum(paid_event_count), 0)::BIGINT,
       coalesce(sum(gross_revenue), 0)
FROM {{gold_revenue_per_minute}}
UNION ALL
SELECT 'analytics.gold_order_cancellation_rate', count(*),
       coalesce(sum(created_order_count + cancelled_order_count), 0)::BIGINT, NULL
FROM {{gold_order_cancellation_rate}}
UNION ALL
SELECT 'analytics.gold_conversion_funnel', count(*),
       coalesce(sum(page_view_count + add_to_cart_count + checkout_started_count + order_paid_count), 0)::BIGINT,
       NULL
FROM {{gold_conversion_funnel}}
