-- Sessions whose latest version is open, closed by their last event.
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
), ranked AS (
    SELECT *, CAST(year(date) * 100 + month(date) AS INTEGER) AS ym,
           row_number() OVER (PARTITION BY year(date) * 100 + month(date), app_id, session_id
                              ORDER BY ended_at DESC NULLS LAST, seq DESC) AS rn
    FROM sv
), latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1), ev AS (
    SELECT coalesce(app_id, '') AS app_id, coalesce(session_id, '') AS session_id, event_name,
           date_trunc('millisecond', timezone('UTC', event_time)) AS event_time
    FROM app_events WHERE event_time IS NOT NULL
)
SELECT ym, l.app_id, l.session_id, started_at, coalesce(max(event_time), started_at) AS ended_at,
       CAST(floor(epoch_ms(coalesce(max(event_time), started_at) - started_at) / 1000) AS BIGINT) AS duration_seconds,
       count(event_time) AS event_count, count(*) FILTER (event_name = 'page_view') AS page_view_count
FROM latest l LEFT JOIN ev ON ev.app_id = l.app_id AND ev.session_id = l.session_id
                          AND event_time BETWEEN started_at AND started_at + INTERVAL 24 HOUR
WHERE ended_at IS NULL
GROUP BY ym, l.app_id, l.session_id, started_at
