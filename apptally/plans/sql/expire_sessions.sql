WITH sv AS (
    SELECT coalesce(session_id, '') AS session_id,
           coalesce(app_id, '') AS app_id,
           coalesce(user_id, '') AS user_id,
           coalesce(anonymous_id, '') AS anonymous_id,
           date_trunc('millisecond', timezone('UTC', started_at)) AS started_at,
           date_trunc('millisecond', timezone('UTC', ended_at)) AS ended_at,
           duration_seconds,
           coalesce(page_view_count, 0) AS page_view_count,
           coalesce(event_count, 0) AS event_count,
           coalesce(entry_page, '') AS entry_page,
           coalesce(entry_referrer, '') AS entry_referrer,
           coalesce(exit_page, '') AS exit_page,
           coalesce(platform, '') AS platform,
           coalesce(os, '') AS os,
           coalesce(browser, '') AS browser,
           coalesce(device_type, '') AS device_type,
           coalesce(country_code, '') AS country_code,
           coalesce(region, '') AS region,
           coalesce(city, '') AS city,
           coalesce(utm_source, '') AS utm_source,
           coalesce(utm_medium, '') AS utm_medium,
           coalesce(utm_campaign, '') AS utm_campaign,
           CAST(coalesce(is_bounce, 0) AS SMALLINT) AS is_bounce,
           CAST(coalesce(converted, 0) AS SMALLINT) AS converted,
           CAST(timezone('UTC', started_at) AS DATE) AS date,
           seq
    FROM session_versions
    WHERE started_at IS NOT NULL
      AND coalesce(duration_seconds BETWEEN 0 AND 4294967295, true)
      AND coalesce(page_view_count BETWEEN 0 AND 4294967295, true)
      AND coalesce(event_count BETWEEN 0 AND 4294967295, true)
)
SELECT * FROM sv WHERE started_at + INTERVAL 2 YEAR > TIMESTAMP '2025-10-16 00:00:00'
