WITH week AS (
    SELECT dayname(moment) AS weekday, hour(moment)::INTEGER AS hour
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS hours (moment)
)
SELECT weekday, hour, count(ts) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (level = 'paid') / nullif(count(ts), 0) AS paid_share
FROM week LEFT JOIN {{plays}} ON dayname(ts) = weekday AND hour(ts) = hour
GROUP BY ALL
