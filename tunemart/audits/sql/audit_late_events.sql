WITH deliveries AS (
    SELECT load_date, ts, load_date - ts::DATE AS delay,
           row(artist, auth, first_name, gender, item_in_session, last_name, length, level,
               location, method, page, registration, session_id, song, status, ts, user_agent,
               user_id) AS event,
           min(load_date) OVER (PARTITION BY event) AS first_load_date
    FROM log_events_staging
)
SELECT load_date, count(*) AS event_rows, count(*) - count(ts) AS undated_rows,
       count(*) FILTER (delay > 1) AS late_rows, max(delay)::INTEGER AS max_delay_days,
       count(*) - count(DISTINCT event) AS doubled_rows,
       count(*) FILTER (load_date > first_load_date) AS resent_rows
FROM deliveries
GROUP BY ALL
