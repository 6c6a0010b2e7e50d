WITH moves AS (
    SELECT page AS from_page, lead(page) OVER (
        PARTITION BY session_id ORDER BY ts, item_in_session NULLS FIRST, page
    ) AS to_page
    FROM (SELECT DISTINCT session_id, ts, item_in_session, page FROM log_events_staging)
    WHERE session_id IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
)
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves
GROUP BY from_page, to_page
