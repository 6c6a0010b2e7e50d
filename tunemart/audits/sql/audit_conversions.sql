WITH typed_columns (table_name, column_name) AS (
    SELECT 'log_events_staging', unnest(
        ['item_in_session', 'length', 'registration', 'session_id', 'status', 'ts', 'user_id'])
    UNION ALL
    SELECT 'songs_staging', unnest(
        ['num_songs', 'artist_latitude', 'artist_longitude', 'duration', 'year'])
)
SELECT table_name, column_name,
       count(line_no) - count(value) AS missing_values,
       count(*) FILTER (NOT regexp_matches(value, '\S')) AS blank_values,
       count(*) FILTER (fits) AS converted_values,
       count(*) FILTER (fits AND number % 1 <> 0) AS rounded_values,
       count(*) FILTER (reason = 'bad_value') AS refused_values
FROM typed_columns
LEFT JOIN (FROM {{raw_values}} WHERE is_object) USING (table_name, column_name)
GROUP BY ALL
