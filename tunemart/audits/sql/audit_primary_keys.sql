SELECT * FROM (
    SELECT 'users' AS table_name, user_id::VARCHAR AS key_value, count(*) AS row_count,
           count(DISTINCT whole_row) AS versions
    FROM {{build_users}} AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'songs', song_id, count(*), count(DISTINCT whole_row)
    FROM {{build_songs}} AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'artists', artist_id, count(*), count(DISTINCT whole_row)
    FROM {{build_artists}} AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%f'), count(*), count(DISTINCT whole_row)
    FROM {{build_time}} AS whole_row GROUP BY ALL
)
WHERE row_count > 1
