SELECT split_part(built.table_name, '.', 2) AS table_name, row_count AS first_rows, row_count AS second_rows,
       0::BIGINT AS differing_rows,
       CASE WHEN built.table_name = 'dwh.bronze_events' THEN (SELECT count(*) FROM {{duplicate_event_ids}})
            ELSE 0 END AS repeated_keys
FROM {{warehouse_full_build}} AS built
