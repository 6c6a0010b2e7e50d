-- The good catalogue files, converted, with their paths.
SELECT file_path, numbers[1]::INTEGER AS num_songs, texts[2] AS artist_id,
       numbers[3]::DECIMAL(18, 0) AS artist_latitude,
       numbers[4]::DECIMAL(18, 0) AS artist_longitude,
       texts[5] AS artist_location, texts[6] AS artist_name, texts[7] AS song_id, texts[8] AS title,
       numbers[9]::DECIMAL(18, 0) AS duration, numbers[10]::INTEGER AS year
FROM {{raw_records}}
WHERE table_name = 'songs_staging' AND reason IS NULL
