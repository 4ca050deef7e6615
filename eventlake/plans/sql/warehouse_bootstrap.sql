WITH stored (table_name, input_table, table_rows) AS (
    SELECT 'ods.raw_ecommerce_events', 'raw_events', count(*) FROM raw_events
    UNION ALL
    SELECT 'meta.batch_job_checkpoint', 'job_checkpoints', count(*) FROM job_checkpoints
)
SELECT stored.table_name, column_name, ordinal_position::INTEGER AS column_position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       table_rows
FROM stored JOIN information_schema.columns AS listed ON listed.table_name = input_table
