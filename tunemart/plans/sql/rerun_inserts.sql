SELECT table_name, stored AS rows_first, 2 * stored AS rows_second, keys AS keys_first,
       if(table_name = 'songplays', 2 * keys, keys) AS keys_second
FROM {{star_counts}}
