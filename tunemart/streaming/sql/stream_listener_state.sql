SELECT user_id, first(level ORDER BY ts DESC, level DESC) FILTER (level IS NOT NULL) AS level,
       min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS event_rows,
       count(*) FILTER (page = 'NextSong') AS plays
FROM log_events_staging
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
