-- What one run of the five inserts selects and stores.
SELECT 1 AS step, 'songplays' AS table_name,
       (SELECT count(*) FROM {{selected_facts}}) AS selected,
       count(*) AS stored, count(*) AS keys, count(artist_id) AS matched
FROM {{facts}}
UNION ALL
SELECT 2, 'users', (SELECT count(*) FROM {{plays}}), count(*), count(DISTINCT user_id), NULL
FROM {{build_users}}
UNION ALL
SELECT 3, 'songs', (SELECT count(*) FROM songs_staging), count(*), count(DISTINCT song_id), NULL
FROM {{build_songs}}
UNION ALL
SELECT 4, 'artists', (SELECT count(*) FROM songs_staging), count(*), count(DISTINCT artist_id), NULL
FROM {{build_artists}}
UNION ALL
SELECT 5, 'time', (SELECT count(*) FROM log_events_staging), count(*),
       count(DISTINCT start_time), NULL
FROM {{build_time}}
