-- The catalogue records that the song dimension accepts.
SELECT * FROM songs_staging
WHERE strlen(song_id) <= 30 AND strlen(title) <= 100 AND strlen(artist_id) <= 30
