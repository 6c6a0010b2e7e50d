SELECT row_no, row_no - min(row_no) OVER (PARTITION BY user_id) AS user_row_no, * EXCLUDE (row_no)
FROM (
    SELECT *, row_number() OVER (
        ORDER BY user_id, start_time, session_id NULLS FIRST, song_id NULLS FIRST,
                 artist_id NULLS FIRST, level NULLS FIRST, location NULLS FIRST,
                 user_agent NULLS FIRST
    ) - 1 AS row_no
    FROM {{facts}}
)
