WITH objects AS (
    SELECT *, unnest(list_distinct(json_keys(raw_text))) AS json_key
    FROM (SELECT 'log' AS dataset, arrived_at, line_text AS raw_text FROM log_lines
          UNION ALL SELECT 'song', arrived_at, body FROM song_files)
    WHERE json_valid(raw_text) AND regexp_matches(raw_text, '^\s*\{')
), used_keys (dataset, json_key) AS (
    SELECT 'log', regexp_extract(json_path, '^\$(?:\.|\['')(.*?)(?:''\])?$', 1) FROM log_paths
    UNION SELECT 'song', column_name FROM (DESCRIBE songs_staging) WHERE column_name <> 'load_date'
)
SELECT dataset, json_key,
       CASE json_type(raw_text, '/' || replace(replace(json_key, '~', '~0'), '/', '~1'))
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
       END AS json_type,
       count(*) AS records, min(arrived_at) AS first_seen, count(used_keys.dataset) > 0 AS mapped
FROM objects LEFT JOIN used_keys USING (dataset, json_key)
GROUP BY 1, 2, 3
