WITH pv AS (
    SELECT DISTINCT coalesce(app_id, '') AS app_id,
           session_id,
           regexp_extract(coalesce(url, ''), '^(?:[^/?#]*//)?[^/?#]*(/[^?#]*)?', 1) AS path,
           date_trunc('millisecond', timezone('UTC', viewed_at)) AS viewed_at
    FROM page_views
    WHERE viewed_at IS NOT NULL AND session_id != ''
), moves AS (
    SELECT CAST(viewed_at AS DATE) AS date, app_id, path AS from_path,
           lead(path) OVER (PARTITION BY app_id, session_id, date_trunc('month', viewed_at) ORDER BY viewed_at, path) AS to_path
    FROM pv
)
SELECT date, app_id, from_path, to_path, count(*) AS transitions
FROM moves WHERE to_path IS NOT NULL GROUP BY ALL
