WITH measured AS (
    SELECT job_name, source_table, target_table, status, last_success_end, max(ingested_at) AS newest,
           count(*) FILTER (ingested_at >= last_success_end) AS pending
    FROM job_checkpoints LEFT JOIN {{source_stamps}} ON stamped_table = source_table
    GROUP BY job_name, source_table, target_table, status, last_success_end
)
SELECT * EXCLUDE (newest, pending),
       CASE WHEN source_table NOT IN ('dwh.bronze_events', 'dwh.silver_events') THEN 'unknown_source'
            WHEN last_success_end IS NULL THEN 'not_started'
            WHEN pending > 0 THEN 'behind'
            WHEN last_success_end > newest + INTERVAL 5 MINUTE THEN 'ahead'
            ELSE 'caught_up' END AS progress,
       CASE WHEN progress IN ('behind', 'ahead', 'caught_up') THEN pending END AS pending_rows,
       if(pending_rows > 0, date_diff('microsecond', last_success_end, newest) // 300000000 + 1, pending_rows)
           AS pending_windows
FROM measured
