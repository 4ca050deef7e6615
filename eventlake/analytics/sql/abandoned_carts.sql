WITH silver AS {{priced_events}}
SELECT event_id, user_id, product_id, event_time AS carted_at, amount,
       EXISTS (
           FROM silver AS later
           WHERE later.event_type = 'checkout_started' AND later.session_id = cart.session_id
             AND later.event_time >= cart.event_time
       ) AS reached_checkout
FROM silver AS cart
WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
  AND event_time + INTERVAL 24 HOUR <= (SELECT max(event_time) FROM silver)
  AND NOT EXISTS (
      FROM silver AS later
      WHERE later.event_type IN ('order_created', 'order_paid')
        AND later.user_id = cart.user_id AND later.product_id = cart.product_id
        AND later.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 24 HOUR
  )
