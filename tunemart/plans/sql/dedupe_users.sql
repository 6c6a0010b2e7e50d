SELECT user_id, first_name, last_name, gender, level, source_rows
FROM {{upsert_users}}
JOIN (SELECT user_id, count(*) AS source_rows FROM {{valid_plays}} GROUP BY ALL) USING (user_id)
