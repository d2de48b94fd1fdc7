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
), days AS (
    SELECT user_id, app_id, date, CAST(count(*) AS BIGINT) AS events FROM ev WHERE user_id <> '' GROUP BY user_id, app_id, date
)
SELECT user_id, app_id, date,
       min(date) OVER (PARTITION BY user_id, app_id) AS first_date,
       CAST(date - min(date) OVER (PARTITION BY user_id, app_id) AS INTEGER) AS day_offset,
       events
FROM days
