-- Bronze with each row's amount, and its place among the deliveries of its event; place 1 wins.
SELECT *,
       coalesce(price, 0)::DECIMAL(38, 2) * coalesce(quantity, 1) AS amount,
       count(*) OVER (PARTITION BY event_id) AS deliveries,
       row_number() OVER (
           PARTITION BY event_id
           ORDER BY ingested_at DESC, event_time DESC, raw_payload DESC, event_type DESC, user_id DESC,
                    session_id DESC, order_id DESC, product_id DESC, quantity DESC, price DESC,
                    currency DESC, status DESC, payment_method DESC, device DESC, source DESC
       ) AS preference
FROM {{bronze_events}}
