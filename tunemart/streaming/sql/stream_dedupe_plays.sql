SELECT DISTINCT session_id, item_in_session, ts, user_id, artist, song
FROM {{plays}}
WHERE ts IS NOT NULL
