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
)
SELECT date, app_id, utm_source, utm_medium, utm_campaign,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT session_id) AS DOUBLE) AS sessions,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS users
FROM ev
WHERE event_name = 'session_start'
GROUP BY date, app_id, utm_source, utm_medium, utm_campaign
