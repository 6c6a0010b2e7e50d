WITH owners AS (
    SELECT session_id, count(DISTINCT user_id) AS users, min(user_id) AS owner
    FROM log_events_staging GROUP BY ALL
)
SELECT session_id, item_in_session, ts, page, if(users = 1, owner, -1) AS user_id,
       CASE WHEN users = 1 THEN 'resolved' WHEN users > 1 THEN 'ambiguous' ELSE 'anonymous' END
           AS outcome
FROM log_events_staging AS events LEFT JOIN owners USING (session_id)
WHERE events.user_id IS NULL
