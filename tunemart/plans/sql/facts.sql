-- The stored fact rows, without their generated keys.
SELECT * FROM {{selected_facts}}
WHERE start_time IS NOT NULL
  AND (strlen(level) > 10 OR strlen(song_id) > 30 OR strlen(artist_id) > 30
       OR strlen(location) > 250 OR strlen(user_agent) > 250) IS NOT true
