-- The played songs that no catalogue row equals.
SELECT artist, song, count(*) AS plays
FROM {{plays}} ANTI JOIN songs_staging ON artist = artist_name AND song = title
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY ALL
