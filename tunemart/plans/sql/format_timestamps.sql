SELECT moment, strftime(moment, '%H') AS hh24, strftime(moment, '%d') AS dd,
       printf('%02d', ceil(dayofyear(moment) / 7)::INTEGER) AS ww, strftime(moment, '%b') AS mon,
       printf('%04d', year(moment)) AS yyyy, rpad(strftime(moment, '%A'), 9, ' ') AS day_name
FROM (SELECT ts AS moment FROM log_events_staging UNION SELECT o_orderdate FROM orders)
WHERE moment IS NOT NULL
