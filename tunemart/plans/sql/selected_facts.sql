-- The fact rows before validation.
SELECT ts AS start_time, coalesce(user_id, -1) AS user_id, level, song_id, artist_id, session_id,
       location, user_agent
FROM log_events_staging LEFT JOIN songs_staging ON artist = artist_name AND song = title
