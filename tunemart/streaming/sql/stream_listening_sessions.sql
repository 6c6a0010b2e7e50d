WITH marked AS (
    SELECT user_id, ts, page,
           ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE AS was_idle
    FROM log_events_staging WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (was_idle) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no
    FROM marked
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS event_rows,
       count(*) FILTER (page = 'NextSong') AS plays
FROM numbered
GROUP BY user_id, visit_no
