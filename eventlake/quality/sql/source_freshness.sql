SELECT checked_at, max_ingested_at,
       date_diff('second', date_trunc('second', max_ingested_at), checked_at) AS age_seconds,
       CASE WHEN age_seconds <= 1800 THEN 'pass' WHEN age_seconds <= 7200 THEN 'warn' ELSE 'error' END AS status
FROM (SELECT max(ingested_at) AS max_ingested_at FROM raw_events),
     (SELECT unnest(['2025-03-10 00:15:00', '2025-03-10 01:00:00', '2025-03-10 03:00:00'])::TIMESTAMP AS checked_at)
