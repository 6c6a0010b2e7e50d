WITH played AS (
    SELECT ts, epoch_us(ts)::HUGEINT AS starts, starts + length::HUGEINT * 1000000 AS ends
    FROM {{plays}} WHERE ts IS NOT NULL AND length > 0
), moments AS (
    SELECT moment.ts, moment.plays, count(*) AS running
    FROM (SELECT ts, starts, count(*) AS plays FROM played GROUP BY ALL) AS moment
    JOIN played ON played.starts <= moment.starts AND moment.starts < played.ends
    GROUP BY ALL
)
SELECT ts::DATE AS play_date, sum(plays)::BIGINT AS plays, max(running) AS peak_plays,
       first(ts ORDER BY running DESC, ts) AS peak_at
FROM moments
GROUP BY ALL
