WITH found AS (
    SELECT file_path, line_no,
           json_extract_string(line_text, [
               '$.sessionId', '$.ts', '$.page', '$.trial.name', '$.trial.page', '$.trial.arms[1]'
           ]) AS texts,
           [try_cast(value AS DECIMAL(38, 15)) FOR value IN texts] AS numbers,
           [NOT regexp_matches(coalesce(value, ''), '\S') FOR value IN texts] AS blank
    FROM log_lines
    WHERE json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
)
SELECT file_path, line_no, numbers[1]::BIGINT AS session_id, epoch_ms(numbers[2]::BIGINT) AS ts,
       texts[3] AS page, texts[4] AS trial_name, texts[5] AS trial_page,
       numbers[6]::INTEGER AS second_arm
FROM found
WHERE (blank[1] OR try_cast(numbers[1] AS BIGINT) = numbers[1])
  AND (blank[2] OR numbers[2] % 1 = 0 AND numbers[2] BETWEEN -62135596800000 AND 253402300799999)
  AND (blank[6] OR try_cast(numbers[6] AS INTEGER) = numbers[6])
