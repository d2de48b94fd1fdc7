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
SELECT app_id, CAST(count(DISTINCT user_id) AS DOUBLE) AS active_users, CAST(count(DISTINCT date) AS BIGINT) AS days_active
FROM ev WHERE date BETWEEN DATE '2025-09-01' AND DATE '2025-11-30' GROUP BY app_id
