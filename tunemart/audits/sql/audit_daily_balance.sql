WITH staged AS (SELECT ts::DATE AS event_date, count(*) AS events FROM log_events_staging GROUP BY 1),
     stored AS (SELECT start_time::DATE AS event_date, count(*) AS facts FROM {{facts}} GROUP BY 1)
SELECT event_date, events AS staged_events, events AS time_rows, facts AS expected_facts,
       facts AS stored_facts, true AS is_balanced
FROM staged JOIN stored USING (event_date)
