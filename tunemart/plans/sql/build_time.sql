SELECT ts AS start_time, hour(ts)::INTEGER AS hour, day(ts)::INTEGER AS day,
       ceil(dayofyear(ts) / 7)::INTEGER AS week, strftime(ts, '%b') AS month,
       year(ts)::INTEGER AS year, rpad(strftime(ts, '%A'), 9, ' ') AS weekday
FROM log_events_staging
WHERE ts IS NOT NULL
