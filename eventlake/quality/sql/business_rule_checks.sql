WITH counted AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (status = fitting_status) AS status_fits,
           count(*) FILTER (if(event_type = 'page_view', order_id IS NULL AND product_id IS NULL,
                               order_id IS NOT NULL AND product_id IS NOT NULL)) AS ids_fit,
           count(*) FILTER (if(event_type IN ('page_view', 'checkout_started'), quantity IS NULL AND price IS NULL,
                               quantity IS NOT NULL AND price IS NOT NULL)) AS amounts_fit,
           count(*) FILTER (currency = 'USD') AS currency_known,
           count(*) FILTER (payment_method IN ('card', 'paypal', 'bank_transfer', 'cash_on_delivery'))
               AS payment_method_known,
           count(*) FILTER (device IN ('web', 'ios', 'android')) AS device_known,
           count(*) FILTER (source IN ('direct', 'email', 'ads', 'organic')) AS source_known
    FROM {{bronze_events}} JOIN {{event_vocabulary}} USING (event_type)
)
SELECT rule_name, checked_rows, checked_rows - passing AS failing_rows,
       if(passing = checked_rows, 'pass', 'fail') AS status
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE passing)
