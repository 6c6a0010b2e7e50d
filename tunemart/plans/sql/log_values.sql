-- A row per non-blank log line and staging column: the text that the path list finds for it.
SELECT file_path, line_no, arrived_at, line_text AS raw_text, column_no,
       json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') AS is_object,
       CASE WHEN is_object THEN json_extract_string(
           line_text, '$."' || regexp_extract(json_path, '^\$(?:\.|\['')(.*?)(?:''\])?$', 1) || '"'
       ) END AS value
FROM log_lines JOIN log_paths ON regexp_matches(line_text, '\S')
