WITH songs AS (
    SELECT artist_name, title, count(*) AS catalogue_rows, count(DISTINCT song_id) AS song_ids
    FROM songs_staging GROUP BY ALL
)
SELECT songs.*, count(*) AS event_rows, sum(catalogue_rows - 1)::BIGINT AS extra_rows
FROM songs JOIN log_events_staging ON artist = artist_name AND song = title
WHERE catalogue_rows > 1
GROUP BY ALL
