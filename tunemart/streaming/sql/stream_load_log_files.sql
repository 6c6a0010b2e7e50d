SELECT file_path, line_no,
       texts[1] AS artist, texts[2] AS auth, texts[3] AS first_name, texts[4] AS gender,
       numbers[5]::INTEGER AS item_in_session, texts[6] AS last_name,
       numbers[7]::DECIMAL(18, 0) AS length, texts[8] AS level, texts[9] AS location,
       texts[10] AS method, texts[11] AS page, numbers[12]::BIGINT AS registration,
       numbers[13]::BIGINT AS session_id, texts[14] AS song, numbers[15]::INTEGER AS status,
       epoch_ms(numbers[16]::BIGINT) AS ts, texts[17] AS user_agent, numbers[18]::BIGINT AS user_id
FROM {{raw_records}}
WHERE table_name = 'log_events_staging' AND reason IS NULL
