WITH members AS (
    SELECT session_id, artist, song, count(*) OVER (PARTITION BY artist, song) AS sessions
    FROM {{plays}}
    WHERE session_id IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY session_id, artist, song
), pairs AS (
    SELECT own.artist, own.song, other.artist AS other_artist, other.song AS other_song,
           count(*) AS shared_sessions, count(*) / sqrt(max(own.sessions * other.sessions)) AS cosine
    FROM members AS own JOIN members AS other USING (session_id)
    WHERE own.artist <> other.artist OR own.song <> other.song
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT artist, song, row_number() OVER (
           PARTITION BY artist, song ORDER BY shared_sessions DESC, other_artist, other_song
       )::INTEGER AS place,
       other_artist, other_song, shared_sessions, cosine
FROM pairs
QUALIFY place <= 10
