WITH totals AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, artist, song, count(*) AS plays,
           count(DISTINCT user_id) AS listeners
    FROM {{plays}}
    WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
), chart AS (
    SELECT week_start, row_number() OVER (
               PARTITION BY week_start ORDER BY plays DESC, listeners DESC, artist, song
           )::INTEGER AS place,
           artist, song, plays, listeners
    FROM totals QUALIFY place <= 100
)
SELECT chart.*,
       max(earlier.place) FILTER (earlier.week_start = chart.week_start - 7) AS previous_place,
       count(*)::INTEGER AS weeks_on_chart
FROM chart JOIN chart AS earlier USING (artist, song)
WHERE earlier.week_start <= chart.week_start
GROUP BY ALL
