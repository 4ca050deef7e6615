-- Each event type with the status that goes with it.
SELECT * FROM (
    VALUES ('page_view', 'viewed'), ('add_to_cart', 'carted'), ('checkout_started', 'checkout_started'),
           ('order_created', 'created'), ('order_paid', 'paid'), ('order_cancelled', 'cancelled')
) AS vocabulary (event_type, fitting_status)
