-- The plays that the user dimension accepts.
SELECT * FROM {{plays}}
WHERE user_id IS NOT NULL AND strlen(first_name) <= 100 AND strlen(last_name) <= 100
  AND strlen(gender) <= 10 AND strlen(level) <= 10
