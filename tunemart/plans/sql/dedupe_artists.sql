SELECT * EXCLUDE (copies), sum(copies) OVER (PARTITION BY artist_id)::BIGINT AS source_rows,
       count(*) OVER (PARTITION BY artist_id) AS versions
FROM (SELECT *, count(*) AS copies FROM {{build_artists}} GROUP BY ALL)
QUALIFY row_number() OVER (
    PARTITION BY artist_id
    ORDER BY copies DESC, name, location NULLS LAST, latitude NULLS LAST, longitude NULLS LAST
) = 1
