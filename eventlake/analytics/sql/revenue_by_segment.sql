SELECT coalesce(nullif(concat_ws(',', if(grouping(device) = 0, 'device', NULL), if(grouping(source) = 0, 'source', NULL),
                                 if(grouping(payment_method) = 0, 'payment_method', NULL)), ''), 'total') AS grouped_by,
       currency, device, source, payment_method,
       count(*) AS paid_event_count, count(DISTINCT user_id) AS paying_users, sum(amount) AS gross_revenue
FROM {{priced_events}}
WHERE event_type = 'order_paid'
GROUP BY currency, CUBE (device, source, payment_method)
