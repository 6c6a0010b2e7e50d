WITH log_events_staging AS MATERIALIZED {{load_log_events}},
     songs_staging AS MATERIALIZED {{load_song_files}}
SELECT table_name, stored AS row_count, selected - stored AS rows_rejected, keys AS distinct_keys,
       matched AS matched_rows
FROM {{star_counts}}
UNION ALL
SELECT table_name, rows_loaded, rows_rejected, NULL, NULL FROM {{load_staging}}
