WITH periods AS (
    SELECT time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS period_start,
           artist, song
    FROM {{plays}} WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
)
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, artist, song)::INTEGER
           AS place,
       artist, song, count(*) AS plays
FROM periods
GROUP BY period_start, artist, song
QUALIFY place <= 10
