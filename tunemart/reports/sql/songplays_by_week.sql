SELECT year, week, count(*) AS fact_rows, count(artist_id) AS matched_rows,
       count(*) FILTER (isodow(start_time) >= 6) AS weekend_rows,
       count(DISTINCT nullif(user_id, -1)) AS active_users, count(DISTINCT session_id) AS sessions
FROM {{facts}} JOIN {{dedupe_time}} USING (start_time)
GROUP BY ALL
