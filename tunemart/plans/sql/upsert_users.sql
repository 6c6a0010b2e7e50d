SELECT user_id, first_name, last_name, gender, level, ts AS last_ts,
       date_trunc('month', min(load_date) OVER (PARTITION BY user_id))::DATE AS inserted_month,
       date_trunc('month', load_date)::DATE AS updated_month
FROM {{valid_plays}}
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY ts DESC NULLS LAST, level DESC, last_name DESC, first_name DESC, gender DESC, load_date
) = 1
