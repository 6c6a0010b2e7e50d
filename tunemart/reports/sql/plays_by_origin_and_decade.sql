WITH latest AS (
    SELECT *, artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL AS is_located
    FROM songs_staging
    QUALIFY row_number() OVER (
        PARTITION BY artist_name, title
        ORDER BY load_date DESC, year DESC NULLS LAST, artist_latitude DESC NULLS LAST,
                 artist_longitude DESC NULLS LAST
    ) = 1
)
SELECT if(is_located, floor(artist_latitude / 10)::BIGINT * 10, NULL) AS latitude_band,
       if(is_located, floor(artist_longitude / 10)::BIGINT * 10, NULL) AS longitude_band,
       if(year > 0, year // 10 * 10, NULL) AS decade,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM {{plays}} JOIN latest ON artist = artist_name AND song = title
GROUP BY ALL
