SELECT (4 - bit_count(grouping(year, month, level, gender)))::INTEGER AS depth,
       year, month, level, gender, count(*) AS fact_rows,
       count(DISTINCT nullif(user_id, -1)) AS active_users, count(DISTINCT artist_id) AS artists,
       coalesce(sum(duration), 0)::BIGINT AS song_seconds
FROM {{songplays_with_dimensions}} LEFT JOIN {{dedupe_time}} USING (start_time)
GROUP BY ROLLUP (year, month, level, gender)
