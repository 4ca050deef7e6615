SELECT event_id, event_type, event_time, campaign_id, voucher_code, shipping_city FROM {{widened_events}}
