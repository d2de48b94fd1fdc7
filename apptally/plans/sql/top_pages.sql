WITH pv AS (
    SELECT coalesce(app_id, '') AS app_id,
           coalesce(session_id, '') AS session_id,
           regexp_extract(coalesce(url, ''), '^(?:[^/?#]*//)?[^/?#]*(/[^?#]*)?', 1) AS path,
           time_on_page_s,
           date_trunc('millisecond', timezone('UTC', viewed_at)) AS viewed_at,
           CAST(timezone('UTC', viewed_at) AS DATE) AS date
    FROM page_views
    WHERE viewed_at IS NOT NULL
)
SELECT date, app_id, path,
       CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       avg(time_on_page_s) AS avg_time_on_page_s
FROM pv GROUP BY date, app_id, path
