WITH ev AS (
    SELECT coalesce(app_id, '') AS app_id,
           coalesce(session_id, '') AS session_id,
           coalesce(user_id, '') AS user_id,
           coalesce(event_name, '') AS event_name,
           coalesce(platform, '') AS platform,
           coalesce(utm_source, '') AS utm_source,
           coalesce(utm_medium, '') AS utm_medium,
           coalesce(utm_campaign, '') AS utm_campaign,
           date_trunc('millisecond', timezone('UTC', event_time)) AS event_time,
           timezone('UTC', received_at) AS raw_received_at,
           CAST(timezone('UTC', event_time) AS DATE) AS date
    FROM app_events
    WHERE event_time IS NOT NULL
), kept AS (SELECT * FROM ev), fs AS (
    SELECT user_id, app_id, min(date) AS first_date FROM kept WHERE user_id <> '' GROUP BY user_id, app_id
), per_user AS (
    SELECT fs.user_id, fs.app_id, fs.first_date,
           bool_or(kept.date BETWEEN fs.first_date + 1 AND fs.first_date + 7) AS retained
    FROM fs JOIN kept ON kept.user_id = fs.user_id AND kept.app_id = fs.app_id
    GROUP BY fs.user_id, fs.app_id, fs.first_date
)
SELECT first_date, app_id,
       CAST(count(*) AS BIGINT) AS cohort_size,
       CAST(count_if(retained) AS BIGINT) AS retained_7d,
       round_even(CAST(count_if(retained) AS DOUBLE) / count(*) * 100 * 100, 0) / 100 AS retention_rate_7d
FROM per_user
GROUP BY first_date, app_id
