WITH cells AS (
    SELECT *, 1 AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), described AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE raw_events)
)
SELECT column_name, count(present) AS row_count, count(present) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       if(is_text, count(*) FILTER (cell = ''), NULL) AS empty_count,
       if(is_text, count(*) FILTER (cell LIKE ' %' OR cell LIKE '% '), NULL) AS padded_count,
       if(is_text, max(strlen(cell)), NULL) AS max_bytes
FROM described LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text
