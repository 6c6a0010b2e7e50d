WITH agents AS (
    SELECT *, replace(user_agent, '"', '') AS agent,
           if(contains(agent, '('), replace(agent[strpos(agent, '(') + 1:], ')', ';'), '') AS inside
    FROM log_events_staging
)
SELECT if(strpos(agent, '/') > 1, split_part(agent, '/', 1), 'unknown') AS app,
       if(strpos(inside, ';') > 1, split_part(inside, ';', 1), 'unknown') AS device,
       count(*) AS requests, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (status >= 400) AS errors, errors / nullif(count(status), 0) AS error_rate
FROM agents
GROUP BY 1, 2
