-- Messages with their value as JSON, if it is an object.
SELECT * REPLACE (CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body)
FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS body FROM topic_messages)
