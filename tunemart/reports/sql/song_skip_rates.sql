WITH played AS {{plays}}, gaps AS (
    SELECT *, (
        SELECT date_diff('microsecond', played.ts, min(later.ts)) FROM played AS later
        WHERE later.session_id = played.session_id AND later.ts > played.ts
    ) AS gap
    FROM played
)
SELECT artist, song, count(*) AS judged_plays,
       count(*) FILTER (gap < length::HUGEINT * 500000) AS skips, skips / count(*) AS skip_rate
FROM gaps
WHERE gap IS NOT NULL AND length > 0 AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
