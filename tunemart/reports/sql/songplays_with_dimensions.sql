SELECT start_time, facts.user_id, session_id, facts.level, facts.song_id, facts.artist_id,
       gender, users.level AS current_level, title, year AS release_year, duration,
       artists.name AS artist_name, artists.location AS artist_location
FROM {{facts}} AS facts
LEFT JOIN {{dedupe_users}} AS users ON users.user_id = facts.user_id
LEFT JOIN {{upsert_songs}} AS songs ON songs.song_id = facts.song_id
LEFT JOIN {{dedupe_artists}} AS artists ON artists.artist_id = facts.artist_id
