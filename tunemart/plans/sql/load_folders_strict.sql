WITH files AS (
    SELECT DISTINCT 'log_events_staging' AS table_name, file_path, 3 AS depth FROM log_lines
    UNION ALL SELECT 'songs_staging', file_path, 2 FROM song_files
)
SELECT table_name, array_to_string(string_split(file_path, '/')[1:depth], '/') AS folder,
       if(count(reason) > 0, 'failed', 'committed') AS status,
       if(count(reason) > 0, 0, count(line_no)) AS rows_loaded,
       min(file_path) FILTER (reason IS NOT NULL) AS bad_file
FROM files LEFT JOIN {{raw_records}} USING (table_name, file_path)
GROUP BY 1, 2
