SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM songs_staging
WHERE strlen(artist_id) <= 30 AND strlen(artist_name) <= 100
  AND coalesce(strlen(artist_location), 0) <= 100
