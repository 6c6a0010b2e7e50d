SELECT * EXCLUDE (load_date), min(load_date) AS first_load_date, count(*) AS copies
FROM log_events_staging
GROUP BY ALL
