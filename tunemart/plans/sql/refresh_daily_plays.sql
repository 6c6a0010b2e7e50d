SELECT ts::DATE AS play_date, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners,
       count(DISTINCT date_trunc('month', load_date)) AS refreshes,
       date_trunc('month', max(load_date))::DATE AS last_refresh
FROM {{plays}}
WHERE ts IS NOT NULL
GROUP BY ALL
