-- A row per non-blank raw record: its values in column order, and its first fault.
SELECT table_name, file_path, line_no, raw_text,
       list(value ORDER BY column_no) AS texts,
       list(number ORDER BY column_no) AS numbers,
       arg_min(reason, column_no) FILTER (reason IS NOT NULL) AS reason,
       arg_min(column_name, column_no) FILTER (reason <> 'malformed') AS column_name
FROM {{raw_values}}
GROUP BY ALL
