-- One profile per app and identified user over all four tables.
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
), latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1), rows AS (
    SELECT coalesce(app_id, '') AS app_id, user_id, date_trunc('millisecond', timezone('UTC', event_time)) AS happened_at, 'e' AS kind,
           event_name = 'purchase' AS purchase, event_value AS value, NULL AS source
    FROM app_events WHERE event_time IS NOT NULL AND user_id <> ''
    UNION ALL SELECT app_id, user_id, started_at, 's', false, NULL, nullif(utm_source, '') FROM latest WHERE user_id <> ''
    UNION ALL SELECT coalesce(app_id, ''), user_id, date_trunc('millisecond', timezone('UTC', viewed_at)), 'p', false, NULL, NULL
    FROM page_views WHERE viewed_at IS NOT NULL AND user_id <> ''
    UNION ALL SELECT coalesce(app_id, ''), user_id, date_trunc('millisecond', timezone('UTC', occurred_at)), 'r', false, NULL, NULL
    FROM app_errors WHERE occurred_at IS NOT NULL AND user_id <> ''
), sources AS (
    SELECT app_id, user_id, source, row_number() OVER (PARTITION BY app_id, user_id ORDER BY happened_at, source) AS nth FROM rows WHERE source IS NOT NULL
)
SELECT app_id, user_id, min(happened_at) AS first_at, max(happened_at) AS last_at,
       count_if(kind = 'e')::BIGINT AS events, count_if(kind = 's')::BIGINT AS sessions,
       count_if(kind = 'p')::BIGINT AS page_views, count_if(kind = 'r')::BIGINT AS errors,
       count_if(purchase)::BIGINT AS purchases, coalesce(sum(value) FILTER (purchase), 0) AS revenue,
       coalesce(any_value(first_source.source), '') AS first_source
FROM rows LEFT JOIN (SELECT * FROM sources WHERE nth = 1) first_source USING (app_id, user_id)
GROUP BY app_id, user_id
