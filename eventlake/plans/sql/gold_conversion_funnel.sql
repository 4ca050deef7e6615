SELECT metric_minute, page_view_count, add_to_cart_count, checkout_started_count, order_paid_count
FROM {{gold_minutes}}
