WITH played AS (SELECT * FROM {{plays}} WHERE ts IS NOT NULL AND user_id IS NOT NULL),
streaks AS (
    SELECT user_id, count(*) AS days
    FROM (SELECT user_id, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INTEGER AS run
          FROM (SELECT DISTINCT user_id, ts::DATE AS day FROM played))
    GROUP BY user_id, run
), favourites AS (
    SELECT user_id, artist AS top_artist FROM played WHERE artist IS NOT NULL
    GROUP BY user_id, artist
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1
)
SELECT user_id, count(*) AS plays, min(ts) AS first_play, max(ts) AS last_play,
       coalesce(sum(length), 0)::BIGINT AS song_seconds, count(DISTINCT ts::DATE) AS active_days,
       longest_streak, count(DISTINCT artist) AS artists, top_artist
FROM played
JOIN (SELECT user_id, max(days) AS longest_streak FROM streaks GROUP BY ALL) USING (user_id)
LEFT JOIN favourites USING (user_id)
GROUP BY ALL
