WITH files AS (
    SELECT file_path, count(*) FILTER (regexp_matches(line_text, '\S')) AS records,
           CASE WHEN max(arrived_at) < '2025-03-01' THEN 1
                WHEN max(arrived_at) < '2025-04-01' THEN 2 ELSE 3 END AS run_no
    FROM log_lines GROUP BY file_path
)
SELECT file_path, run_no, count(line_no) AS rows_loaded, records - count(line_no) AS rows_rejected,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM files LEFT JOIN {{stream_load_log_files}} USING (file_path)
GROUP BY file_path, run_no, records
