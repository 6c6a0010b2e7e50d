WITH first_records AS (
    SELECT * FROM songs_staging
    QUALIFY row_number() OVER (
        PARTITION BY artist_name, title ORDER BY load_date, song_id NULLS LAST, artist_id
    ) = 1
)
SELECT ts AS start_time, coalesce(user_id, -1) AS user_id, session_id, song_id, artist_id,
       (first_records.load_date - events.load_date)::INTEGER AS days_waited
FROM log_events_staging AS events JOIN first_records ON artist = artist_name AND song = title
WHERE days_waited > 0 AND ts IS NOT NULL
  AND (strlen(level) > 10 OR strlen(location) > 250 OR strlen(user_agent) > 250) IS NOT true
