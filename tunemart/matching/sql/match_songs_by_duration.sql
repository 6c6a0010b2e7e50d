SELECT ts AS start_time, coalesce(user_id, -1) AS user_id, session_id, song_id, artist_id,
       abs(length::BIGINT - duration::BIGINT) AS length_gap
FROM (SELECT *, row_number() OVER () AS play_no FROM {{plays}} WHERE ts IS NOT NULL)
LEFT JOIN songs_staging ON artist = artist_name AND song = title AND song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY play_no ORDER BY length_gap, song_id, artist_id) = 1
