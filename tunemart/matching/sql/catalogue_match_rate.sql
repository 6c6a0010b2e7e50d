WITH classed AS (
    SELECT ts::DATE AS play_date,
           CASE WHEN artist IS NULL OR song IS NULL THEN 'unnamed'
                WHEN EXISTS (FROM songs_staging WHERE artist_name = artist AND title = song)
                    THEN 'matched'
                WHEN artist IN (SELECT artist_name FROM songs_staging) THEN 'title'
                ELSE 'artist' END AS class
    FROM {{plays}} WHERE ts IS NOT NULL
)
SELECT play_date, count(*) AS plays, count(*) FILTER (class = 'unnamed') AS unnamed,
       count(*) FILTER (class = 'matched') AS matched_plays,
       count(*) FILTER (class = 'title') AS unknown_title,
       count(*) FILTER (class = 'artist') AS unknown_artist, matched_plays / count(*) AS match_rate
FROM classed
GROUP BY play_date
