SELECT session_id,
       (lag(item_in_session, 1, -1) OVER (PARTITION BY session_id ORDER BY item_in_session) + 1)
           AS first_missing,
       item_in_session - 1 AS last_missing,
       (item_in_session - first_missing)::BIGINT AS missing_items
FROM (SELECT DISTINCT session_id, item_in_session FROM log_events_staging)
WHERE session_id IS NOT NULL AND item_in_session >= 0
QUALIFY missing_items > 0
