SELECT * EXCLUDE (file_path, line_no) FROM {{stream_load_log_files}}
