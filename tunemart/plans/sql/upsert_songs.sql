SELECT song_id, title, artist_id, year, duration,
       min(load_date) OVER (PARTITION BY song_id) AS first_load_date, load_date AS last_load_date
FROM {{valid_songs}}
QUALIFY row_number() OVER (
    PARTITION BY song_id
    ORDER BY load_date DESC, title DESC, artist_id DESC, year DESC NULLS LAST, duration DESC
) = 1
