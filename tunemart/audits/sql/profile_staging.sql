WITH declared AS (
    SELECT 'log_events_staging' AS table_name, column_name,
           (SELECT count(*) FROM log_events_staging) AS row_count
    FROM (DESCRIBE log_events_staging)
    UNION ALL
    SELECT 'songs_staging', column_name, (SELECT count(*) FROM songs_staging)
    FROM (DESCRIBE songs_staging)
), frequencies AS (
    SELECT 'log_events_staging' AS table_name, column_name, value, count(*) AS copies
    FROM (SELECT COLUMNS(*)::VARCHAR FROM log_events_staging)
        UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
    UNION ALL
    SELECT 'songs_staging', column_name, value, count(*)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM songs_staging)
        UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT table_name, column_name, row_count,
       (row_count - coalesce(sum(copies), 0))::BIGINT AS null_rows,
       coalesce(max(copies) FILTER (value = ''), 0) AS empty_rows,
       count(value) AS distinct_values, coalesce(max(copies), 0) AS top_value_rows
FROM declared LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
