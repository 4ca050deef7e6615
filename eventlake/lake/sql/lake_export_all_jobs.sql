WITH stamps AS {{source_stamps}}, jobs AS (
    SELECT job_name, source_table, target_table FROM job_checkpoints
    WHERE source_table IN ('dwh.bronze_events', 'dwh.silver_events')
    UNION
    SELECT 'backup_export', 'dwh.bronze_events', 'lakehouse.backup_events'
), windows AS (
    SELECT jobs.*,
           coalesce(
               last_success_end,
               (SELECT date_trunc('minute', max(ingested_at)) - INTERVAL 4 MINUTE
                FROM stamps WHERE stamped_table = jobs.source_table),
               TIMESTAMP '2025-03-10 00:10:00'
           ) AS window_start
    FROM jobs LEFT JOIN job_checkpoints USING (job_name, source_table, target_table)
)
SELECT * FROM job_checkpoints ANTI JOIN jobs USING (job_name, source_table, target_table)
UNION ALL
SELECT *, window_start + INTERVAL 5 MINUTE, 'SUCCESS',
       (SELECT count(*) FROM stamps
        WHERE stamped_table = source_table
          AND ingested_at >= window_start AND ingested_at < window_start + INTERVAL 5 MINUTE),
       TIMESTAMP '2025-03-10 00:15:00'
FROM windows
