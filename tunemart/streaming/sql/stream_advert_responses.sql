WITH events AS (
    SELECT DISTINCT session_id, ts, page FROM log_events_staging
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT advert.session_id, advert.ts AS advert_ts, response.ts AS response_ts
FROM events AS advert LEFT JOIN events AS response
    ON response.page = 'Plans' AND response.session_id = advert.session_id
    AND response.ts BETWEEN advert.ts AND advert.ts + INTERVAL 10 MINUTE
WHERE advert.page = 'Advert'
