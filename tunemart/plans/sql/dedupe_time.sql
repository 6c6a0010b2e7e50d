SELECT *, count(*) AS source_rows FROM {{build_time}} GROUP BY ALL
