WITH RECURSIVE presence AS (
    SELECT session_id, user_id, count(*) AS event_count FROM {{silver_events}} GROUP BY ALL
), links AS (
    SELECT DISTINCT one.user_id, other.user_id AS neighbour
    FROM presence AS one JOIN presence AS other USING (session_id)
), reached (user_id, origin) AS (
    SELECT user_id, user_id FROM presence
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (user_id) WHERE origin < neighbour
)
SELECT user_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_users,
       sum(event_count) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_events
FROM (SELECT user_id, min(origin) AS cluster_id FROM reached GROUP BY user_id)
JOIN (SELECT user_id, sum(event_count) AS event_count FROM presence GROUP BY user_id) USING (user_id)
