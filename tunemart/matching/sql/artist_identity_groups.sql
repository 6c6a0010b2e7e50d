WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, lower(trim(artist_name, ' ')) AS name FROM songs_staging
), reachable (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT reachable.artist_id, other.artist_id
    FROM reachable JOIN names AS own ON own.artist_id = reached JOIN names AS other USING (name)
    WHERE name <> ''
)
SELECT artist_id, min(reached) AS group_id, count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reachable
GROUP BY artist_id
