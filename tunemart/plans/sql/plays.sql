SELECT * FROM log_events_staging WHERE page = 'NextSong'
