WITH days AS (
    SELECT DISTINCT user_id, ts::DATE AS day, min(ts::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM {{plays}} WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT play_date, count(DISTINCT user_id) FILTER (day = play_date) AS daily_listeners,
       count(DISTINCT user_id) FILTER (day > play_date - 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_28d,
       count(DISTINCT user_id) FILTER (first_day = play_date) AS new_listeners
FROM (SELECT DISTINCT day AS play_date FROM days)
JOIN days ON day <= play_date AND day > play_date - 28
GROUP BY ALL
