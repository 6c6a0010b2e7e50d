SELECT location,
       row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist)::INTEGER AS place,
       artist, plays, plays / sum(plays) OVER (PARTITION BY location) AS local_share,
       local_share / (sum(plays) OVER (PARTITION BY artist) / sum(plays) OVER ()) AS lift
FROM (SELECT location, artist, count(*) AS plays FROM {{plays}} GROUP BY ALL)
WHERE location IS NOT NULL AND artist IS NOT NULL
QUALIFY place <= 5
