WITH objects AS (
    SELECT reason, body,
           CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS payload,
           ['campaign_id', 'voucher_code', 'shipping_city'] AS optional_fields
    FROM {{parsed_messages}}
    WHERE body IS NOT NULL
)
SELECT (body ->> 'campaign_id') IS NOT NULL AS has_campaign,
       (body ->> 'voucher_code') IS NOT NULL AS has_voucher,
       (body ->> 'shipping_city') IS NOT NULL AS has_city,
       count(*) AS messages,
       count(*) FILTER (reason IS NULL) AS landed_rows,
       count(*) FILTER (
           reason IS NULL AND json_type(payload) = 'OBJECT'
           AND [coalesce(json_extract(body, name)::VARCHAR, 'null') FOR name IN optional_fields]
             = [coalesce(json_extract(payload, name)::VARCHAR, 'null') FOR name IN optional_fields]
       ) AS recoverable_rows
FROM objects
GROUP BY ALL
