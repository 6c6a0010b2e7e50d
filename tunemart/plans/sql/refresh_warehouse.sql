-- As after a rebuild, except that the events of the first run saw only the songs of the first run.
WITH events AS (
    FROM {{stream_load_log_files}} JOIN (
        SELECT file_path, max(arrived_at) >= '2025-03-01' AS in_second_run FROM log_lines GROUP BY 1
    ) USING (file_path)
), songs AS (
    SELECT * FROM {{loaded_songs}} JOIN song_files USING (file_path)
)
SELECT * FROM {{rebuild_warehouse}} WHERE table_name <> 'songplays'
UNION ALL
SELECT 'songplays', count(ts), count(*) - count(ts), count(ts),
       count(artist_id) FILTER (ts IS NOT NULL)
FROM events LEFT JOIN songs
  ON artist = artist_name AND song = title AND in_second_run >= (arrived_at >= '2025-03-01')
