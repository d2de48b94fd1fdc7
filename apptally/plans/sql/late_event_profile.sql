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
SELECT date, app_id,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(CAST(raw_received_at AS DATE) > date) AS BIGINT) AS late_events,
       CAST(max(floor((epoch_us(date_trunc('millisecond', raw_received_at)) - epoch_us(event_time)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM ev WHERE raw_received_at IS NOT NULL GROUP BY date, app_id
