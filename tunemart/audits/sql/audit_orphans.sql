WITH facts AS {{facts}}
SELECT dimension, key_value, count(*) AS fact_rows, min(start_time) AS first_seen,
       max(start_time) AS last_seen
FROM (
    SELECT 'users' AS dimension, user_id::VARCHAR AS key_value, start_time
    FROM facts ANTI JOIN {{build_users}} USING (user_id)
    UNION ALL
    SELECT 'songs', song_id, start_time FROM facts ANTI JOIN {{build_songs}} USING (song_id)
    UNION ALL
    SELECT 'artists', artist_id, start_time FROM facts ANTI JOIN {{build_artists}} USING (artist_id)
)
WHERE key_value IS NOT NULL
GROUP BY ALL
