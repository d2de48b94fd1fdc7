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
), numbered AS (
    SELECT row_number() OVER () AS event, * FROM ev
), owned AS (
    SELECT a.event, a.date, a.app_id, a.anonymous_id, a.user_id,
           CASE WHEN a.user_id != '' THEN a.user_id ELSE b.user_id END AS owner
    FROM numbered a LEFT JOIN ev b
      ON a.user_id = '' AND a.anonymous_id != '' AND b.user_id != ''
     AND b.app_id = a.app_id AND b.anonymous_id = a.anonymous_id AND b.event_time >= a.event_time
    QUALIFY row_number() OVER (PARTITION BY a.event ORDER BY b.event_time, b.user_id) = 1
)
SELECT date, app_id,
       count(DISTINCT owner) + count(DISTINCT CASE WHEN owner IS NULL AND anonymous_id != '' THEN anonymous_id END) AS visitors,
       count(*) FILTER (user_id = '' AND owner IS NOT NULL) AS resolved_events,
       count(*) FILTER (user_id = '' AND owner IS NULL) AS unresolved_events
FROM owned GROUP BY ALL
