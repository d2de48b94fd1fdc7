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
SELECT date, app_id, error_type, severity,
       CAST(count(*) AS BIGINT) AS errors,
       CAST(count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS BIGINT) AS sessions,
       CAST(count(DISTINCT user_id) FILTER (WHERE user_id <> '') AS BIGINT) AS users
FROM er GROUP BY date, app_id, error_type, severity
