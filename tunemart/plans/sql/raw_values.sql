-- Every value of every non-blank raw record, converted, with its fault if it has one.
WITH declared (table_name, column_no, column_name, kind, max_bytes, required) AS (
    VALUES ('log_events_staging', 1, 'artist', 'text', 500, false),
           ('log_events_staging', 2, 'auth', 'text', 25, true),
           ('log_events_staging', 3, 'first_name', 'text', 100, false),
           ('log_events_staging', 4, 'gender', 'text', 10, false),
           ('log_events_staging', 5, 'item_in_session', 'int', NULL, false),
           ('log_events_staging', 6, 'last_name', 'text', 100, false),
           ('log_events_staging', 7, 'length', 'decimal', NULL, false),
           ('log_events_staging', 8, 'level', 'text', 10, false),
           ('log_events_staging', 9, 'location', 'text', 250, false),
           ('log_events_staging', 10, 'method', 'text', 10, false),
           ('log_events_staging', 11, 'page', 'text', 50, false),
           ('log_events_staging', 12, 'registration', 'bigint', NULL, false),
           ('log_events_staging', 13, 'session_id', 'bigint', NULL, false),
           ('log_events_staging', 14, 'song', 'text', 500, false),
           ('log_events_staging', 15, 'status', 'int', NULL, false),
           ('log_events_staging', 16, 'ts', 'millis', NULL, false),
           ('log_events_staging', 17, 'user_agent', 'text', 250, false),
           ('log_events_staging', 18, 'user_id', 'bigint', NULL, false),
           ('songs_staging', 1, 'num_songs', 'int', NULL, true),
           ('songs_staging', 2, 'artist_id', 'text', 30, true),
           ('songs_staging', 3, 'artist_latitude', 'decimal', NULL, false),
           ('songs_staging', 4, 'artist_longitude', 'decimal', NULL, false),
           ('songs_staging', 5, 'artist_location', 'text', 500, false),
           ('songs_staging', 6, 'artist_name', 'text', 500, true),
           ('songs_staging', 7, 'song_id', 'text', 30, false),
           ('songs_staging', 8, 'title', 'text', 500, true),
           ('songs_staging', 9, 'duration', 'decimal', NULL, true),
           ('songs_staging', 10, 'year', 'int', NULL, false)
), found AS (
    SELECT * FROM {{log_values}} JOIN declared USING (column_no)
    WHERE table_name = 'log_events_staging'
    UNION ALL BY NAME
    SELECT declared.*, file_path, 1::BIGINT AS line_no, arrived_at, body AS raw_text,
           json_valid(body) AND regexp_matches(body, '^\s*\{') AS is_object,
           CASE WHEN is_object THEN json_extract_string(body, '$.' || column_name) END AS value
    FROM song_files JOIN declared ON table_name = 'songs_staging' AND regexp_matches(body, '\S')
), converted AS (
    SELECT *, try_cast(value AS DECIMAL(38, 15)) AS number,
           CASE kind
               WHEN 'decimal' THEN try_cast(number AS DECIMAL(18, 0)) IS NOT NULL
               WHEN 'int' THEN try_cast(number AS INTEGER) = number
               WHEN 'bigint' THEN try_cast(number AS BIGINT) = number
               WHEN 'millis' THEN number % 1 = 0
                   AND number BETWEEN -62135596800000 AND 253402300799999
               ELSE true
           END AS fits
    FROM found
)
SELECT *,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN regexp_matches(value, '\S') AND fits IS NOT true THEN 'bad_value'
            WHEN required AND (value IS NULL OR kind <> 'text' AND number IS NULL) THEN 'null_value'
            WHEN strlen(value) > max_bytes THEN 'too_long'
       END AS reason
FROM converted
