SELECT table_name, column_name, reason, count(*) AS records, count(DISTINCT file_path) AS files,
       min(file_path) AS first_file
FROM {{load_error_report}}
GROUP BY ALL
