WITH ev AS (
    SELECT coalesce(app_id, '') AS app_id,
           coalesce(user_id, '') AS user_id,
           coalesce(anonymous_id, '') AS anonymous_id,
           event_name, event_value,
           coalesce(utm_source, '') AS utm_source,
           coalesce(utm_medium, '') AS utm_medium,
           coalesce(utm_campaign, '') AS utm_campaign,
           date_trunc('millisecond', timezone('UTC', event_time)) AS event_time,
           CAST(timezone('UTC', event_time) AS DATE) AS date
    FROM app_events
    WHERE event_time IS NOT NULL
), bought AS (
    SELECT row_number() OVER () AS purchase, * FROM ev WHERE user_id != '' AND event_name = 'purchase'
), touched AS (
    SELECT * FROM ev WHERE user_id != '' AND event_name = 'session_start' AND utm_source != ''
), credited AS (
    SELECT b.purchase, b.app_id, b.user_id, b.event_value,
           coalesce(t.utm_source, '') AS utm_source,
           coalesce(t.utm_medium, '') AS utm_medium,
           coalesce(t.utm_campaign, '') AS utm_campaign
    FROM bought b LEFT JOIN touched t
      ON t.app_id = b.app_id AND t.user_id = b.user_id
     AND t.event_time <= b.event_time AND t.event_time >= b.event_time - INTERVAL 720 HOUR
    QUALIFY row_number() OVER (PARTITION BY b.purchase
        ORDER BY t.event_time DESC NULLS LAST, t.utm_source, t.utm_medium, t.utm_campaign) = 1
)
SELECT app_id, utm_source, utm_medium, utm_campaign,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       sum(coalesce(event_value, 0)) AS revenue
FROM credited GROUP BY ALL
