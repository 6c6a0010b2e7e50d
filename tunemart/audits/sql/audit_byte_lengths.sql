WITH limits (table_name, column_name, max_bytes) AS (
    VALUES ('songplays', 'level', 10), ('songplays', 'song_id', 30), ('songplays', 'artist_id', 30),
           ('songplays', 'location', 250), ('songplays', 'user_agent', 250),
           ('users', 'first_name', 100), ('users', 'last_name', 100),
           ('users', 'gender', 10), ('users', 'level', 10),
           ('songs', 'song_id', 30), ('songs', 'title', 100), ('songs', 'artist_id', 30),
           ('artists', 'artist_id', 30), ('artists', 'name', 100), ('artists', 'location', 100)
), selected AS (
    SELECT 'songplays' AS table_name, level, song_id, artist_id, location, user_agent
    FROM {{selected_facts}}
    UNION ALL BY NAME
    SELECT 'users' AS table_name, first_name, last_name, gender, level FROM {{plays}}
    UNION ALL BY NAME
    SELECT 'songs' AS table_name, song_id, title, artist_id FROM songs_staging
    UNION ALL BY NAME
    SELECT 'artists' AS table_name, artist_id, artist_name AS name, artist_location AS location
    FROM songs_staging
), texts AS (
    FROM selected UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, max_bytes, max(strlen(value))::INTEGER AS longest_bytes,
       count(*) FILTER (strlen(value) > max_bytes) AS rows_over,
       count(*) FILTER (strlen(value) > max_bytes AND length(value) <= max_bytes)
           AS rows_over_bytes_only
FROM limits LEFT JOIN texts USING (table_name, column_name)
GROUP BY ALL
