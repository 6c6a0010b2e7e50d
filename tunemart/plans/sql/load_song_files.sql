SELECT * EXCLUDE (file_path) FROM {{loaded_songs}}
