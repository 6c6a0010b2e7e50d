WITH feeds (step, table_name, files) AS (
    SELECT 1, 'log_events_staging', count(DISTINCT file_path) FROM log_lines
    UNION ALL SELECT 2, 'songs_staging', count(DISTINCT file_path) FROM song_files
)
SELECT step, table_name, files, count(line_no) AS records,
       count(line_no) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
FROM feeds LEFT JOIN {{raw_records}} USING (table_name)
GROUP BY ALL
