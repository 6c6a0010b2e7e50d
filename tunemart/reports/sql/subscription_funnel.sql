WITH entries AS (
    SELECT session_id, min(ts) AS entered FROM log_events_staging
    WHERE page = 'Plans' AND session_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), checkouts AS (
    SELECT session_id, min(ts) AS checked_out FROM entries JOIN log_events_staging USING (session_id)
    WHERE page = 'Checkout' AND ts >= entered GROUP BY ALL
), subscriptions AS (
    SELECT session_id, min(ts) AS subscribed FROM checkouts JOIN log_events_staging USING (session_id)
    WHERE page = 'Subscribe' AND ts >= checked_out GROUP BY ALL
)
SELECT date_trunc('week', entered)::DATE AS week_start, count(*) AS plans_sessions,
       count(checked_out) AS checkout_sessions, count(subscribed) AS subscribe_sessions,
       count(subscribed) / count(*) AS conversion
FROM entries LEFT JOIN checkouts USING (session_id) LEFT JOIN subscriptions USING (session_id)
GROUP BY ALL
