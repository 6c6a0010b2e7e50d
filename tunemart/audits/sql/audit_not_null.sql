SELECT 'songplays' AS table_name, unnest(['start_time', 'user_id']) AS column_name,
       count(*) AS rows_checked, count(*) - unnest([count(start_time), count(user_id)]) AS null_rows
FROM {{selected_facts}}
UNION ALL
SELECT 'users', unnest(['user_id', 'first_name', 'last_name', 'gender', 'level']), count(*),
       count(*) - unnest([
           count(user_id), count(first_name), count(last_name), count(gender), count(level)
       ])
FROM {{plays}}
UNION ALL
SELECT 'songs', unnest(['song_id', 'title', 'artist_id', 'duration']), count(*),
       count(*) - unnest([count(song_id), count(title), count(artist_id), count(duration)])
FROM songs_staging
UNION ALL
SELECT 'artists', unnest(['artist_id', 'name']), count(*),
       count(*) - unnest([count(artist_id), count(artist_name)])
FROM songs_staging
UNION ALL
SELECT 'time', 'start_time', count(*), count(*) - count(ts) FROM log_events_staging
