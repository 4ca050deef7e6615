SELECT last_success_end FROM job_checkpoints
WHERE (job_name, source_table, target_table) = ('lake_export', 'dwh.bronze_events', 'lakehouse.raw_events')
