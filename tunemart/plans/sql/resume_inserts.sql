SELECT step, table_name, if(step <= 2, stored, 0) AS rows_after_stop, stored AS rows_final,
       if(step <= 2, 1, 2) AS committed_by
FROM {{star_counts}}
