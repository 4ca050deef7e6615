SELECT lag(stamp) OVER (ORDER BY stamp) AS gap_start, stamp AS gap_end,
       date_diff('second', gap_start, gap_end) AS gap_seconds, if(gap_seconds > 7200, 'error', 'warn') AS status
FROM (SELECT DISTINCT date_trunc('second', ingested_at) AS stamp FROM raw_events)
QUALIFY gap_seconds > 1800
