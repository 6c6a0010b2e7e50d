SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests,
       count(*) - count(user_id) AS anonymous, count(*) FILTER (status >= 400) AS errors,
       count(*) FILTER (page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0)::BIGINT AS song_seconds
FROM log_events_staging
WHERE ts IS NOT NULL
GROUP BY ALL
