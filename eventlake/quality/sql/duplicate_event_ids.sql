SELECT event_id, count(*) AS deliveries, count(DISTINCT bronze) AS distinct_rows,
       count(DISTINCT event_type) AS distinct_types,
       count(DISTINCT date_trunc('minute', event_time)) AS distinct_minutes,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM {{bronze_events}} AS bronze
GROUP BY event_id
HAVING count(*) > 1
