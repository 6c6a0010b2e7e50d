SELECT session_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS event_rows,
       count(*) FILTER (page = 'NextSong') AS plays, count(DISTINCT user_id) AS known_users,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0)::BIGINT AS song_seconds,
       first(page ORDER BY ts, item_in_session NULLS FIRST, page) FILTER (page IS NOT NULL)
           AS entry_page,
       last(page ORDER BY ts, item_in_session NULLS FIRST, page) FILTER (page IS NOT NULL)
           AS exit_page
FROM log_events_staging
WHERE session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
