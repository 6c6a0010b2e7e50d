WITH sessions AS (
    SELECT user_id, session_id, min(ts) AS opened, max(ts) AS closed FROM log_events_staging
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT own.*, count(*) - 1 AS others, count(*) FILTER (other.opened <= own.opened) AS open_then
    FROM sessions AS own JOIN sessions AS other USING (user_id)
    WHERE other.opened <= own.closed AND own.opened <= other.closed
    GROUP BY ALL
)
SELECT user_id, count(*) AS sessions, count(*) FILTER (others > 0) AS overlapping_sessions,
       max(open_then) AS peak_sessions, first(opened ORDER BY open_then DESC, opened) AS peak_at
FROM compared
GROUP BY ALL
HAVING overlapping_sessions > 0
