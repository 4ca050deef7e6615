-- The mends are parsed like messages, by standing in for them under their name.
WITH rejected AS (SELECT topic_partition, topic_offset, reason AS own_reason FROM {{parsed_messages}} WHERE reason NOTNULL),
deciding AS (
    FROM (WITH topic_messages AS (FROM mended_messages) FROM {{parsed_messages}})
    QUALIFY row_number() OVER (
        PARTITION BY topic_partition, topic_offset ORDER BY reason NOTNULL, if(reason IS NULL, mend_id, -mend_id)
    ) = 1
)
SELECT topic_partition, topic_offset,
       CASE WHEN mend.mend_id IS NULL THEN 'not_mended' WHEN mend.reason IS NULL THEN 'landed' ELSE 'still_rejected' END
           AS outcome,
       mend.mend_id, if(mend.mend_id IS NULL, own_reason, mend.reason) AS reason,
       landed.* EXCLUDE (mend_id, topic_partition, topic_offset, msg_value, body, bad_fields, reason),
       (SELECT count(*) FROM topic_messages) - count(*) OVER () + count(landed.mend_id) OVER () AS landing_rows,
       count(*) OVER () - count(landed.mend_id) OVER () AS quarantine_rows
FROM rejected
LEFT JOIN deciding mend USING (topic_partition, topic_offset)
LEFT JOIN (FROM deciding WHERE reason IS NULL) landed USING (topic_partition, topic_offset)
