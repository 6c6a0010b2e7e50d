SELECT table_name, file_path, line_no, column_name, reason, raw_text
FROM {{raw_records}}
WHERE reason IS NOT NULL
