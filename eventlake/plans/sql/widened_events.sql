-- Silver with each event's amount and the optional fields of its payload.
SELECT *, payload ->> 'campaign_id' AS campaign_id, payload ->> 'voucher_code' AS voucher_code,
       payload ->> 'shipping_city' AS shipping_city
FROM (SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS payload FROM {{priced_events}})
