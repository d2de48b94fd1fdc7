WITH er AS (
    SELECT coalesce(app_id, '') AS app_id,
           coalesce(session_id, '') AS session_id,
           coalesce(user_id, '') AS user_id,
           coalesce(error_type, '') AS error_type,
           coalesce(severity, 'error') AS severity,
           coalesce(platform, '') AS platform,
           coalesce(app_version, '') AS app_version,
           date_trunc('millisecond', timezone('UTC', occurred_at)) AS occurred_at,
           CAST(timezone('UTC', occurred_at) AS DATE) AS date
    FROM app_errors
    WHERE occurred_at IS NOT NULL
)
SELECT app_id, app_version, platform,
       CAST(count(*) AS BIGINT) AS errors,
       CAST(count(DISTINCT error_type) AS BIGINT) AS error_types,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM er GROUP BY app_id, app_version, platform
