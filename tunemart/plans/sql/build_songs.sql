SELECT song_id, title, artist_id, year, duration FROM {{valid_songs}}
