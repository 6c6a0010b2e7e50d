SELECT step, table_name, selected AS rows_selected, stored AS rows_inserted,
       selected - stored AS rows_rejected
FROM {{star_counts}}
