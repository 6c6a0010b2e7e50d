SELECT artist_id, count(DISTINCT title) AS titles, count(DISTINCT song) AS played_titles,
       count(song) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners
FROM (SELECT DISTINCT artist_id, artist_name, title FROM songs_staging)
LEFT JOIN {{plays}} ON artist = artist_name AND song = title
GROUP BY ALL
