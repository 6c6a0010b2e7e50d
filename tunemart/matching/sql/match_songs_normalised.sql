WITH wanted AS (
    SELECT *, [trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n]+', ' ', 'g'), ' ')
               FOR name IN [artist, song]] AS normal_form
    FROM {{unmatched_songs}}
), known AS (
    SELECT *, [trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n]+', ' ', 'g'), ' ')
               FOR name IN [artist_name, title]] AS normal_form
    FROM songs_staging
)
SELECT artist, song, plays, count(DISTINCT song_id) AS candidates, min(song_id) AS song_id
FROM wanted LEFT JOIN known USING (normal_form)
GROUP BY artist, song, plays
