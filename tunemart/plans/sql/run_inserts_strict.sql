WITH events AS (SELECT *, date_trunc('month', load_date)::DATE AS load_month FROM log_events_staging),
     songs AS (SELECT *, date_trunc('month', load_date)::DATE AS load_month FROM songs_staging),
checked (load_month, step, is_bad) AS (
    SELECT events.load_month, 1,
           ts IS NULL OR strlen(level) > 10 OR strlen(song_id) > 30 OR strlen(artist_id) > 30
               OR strlen(location) > 250 OR strlen(user_agent) > 250
    FROM events LEFT JOIN songs
        ON artist = artist_name AND song = title AND events.load_month = songs.load_month
    UNION ALL
    SELECT load_month, 2,
           (user_id IS NOT NULL AND strlen(first_name) <= 100 AND strlen(last_name) <= 100
               AND strlen(gender) <= 10 AND strlen(level) <= 10) IS NOT true
    FROM events WHERE page = 'NextSong'
    UNION ALL
    SELECT load_month, 3,
           song_id IS NULL OR strlen(song_id) > 30 OR strlen(title) > 100 OR strlen(artist_id) > 30
    FROM songs
    UNION ALL
    SELECT load_month, 4,
           strlen(artist_id) > 30 OR strlen(artist_name) > 100 OR strlen(artist_location) > 100
    FROM songs
    UNION ALL
    SELECT load_month, 5, ts IS NULL FROM events
), steps AS (
    SELECT load_month, coalesce(min(step) FILTER (is_bad), 6) AS failure,
           unnest([1, 2, 3, 4, 5]) AS step
    FROM checked GROUP BY load_month
)
SELECT load_month, step, ['songplays', 'users', 'songs', 'artists', 'time'][step] AS table_name,
       CASE WHEN step < failure THEN 'committed' WHEN step = failure THEN 'failed'
            ELSE 'skipped' END AS status,
       count(checked.step) FILTER (step < failure) AS row_count
FROM steps LEFT JOIN checked USING (load_month, step)
GROUP BY load_month, step, failure
