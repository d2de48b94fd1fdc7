WITH er AS (
    SELECT coalesce(app_id, '') AS app_id,
           coalesce(error_type, '') AS error_type,
           coalesce(session_id, '') AS session_id,
           date_trunc('hour', timezone('UTC', occurred_at)) AS hour
    FROM app_errors
    WHERE occurred_at IS NOT NULL
),
hourly AS (
    SELECT app_id, error_type, hour,
           count(*) AS errors,
           count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS sessions
    FROM er GROUP BY app_id, error_type, hour
),
scored AS (
    SELECT *,
           coalesce(CAST(sum(errors) OVER w AS DOUBLE) / date_diff('hour', min(hour) OVER w, hour), 0.0) AS usual_per_hour
    FROM hourly
    WINDOW w AS (PARTITION BY app_id, error_type ORDER BY hour
                 RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT app_id, error_type, hour,
       CAST(errors AS BIGINT) AS errors,
       CAST(sessions AS BIGINT) AS sessions,
       usual_per_hour,
       (errors - usual_per_hour) / sqrt(greatest(usual_per_hour, 1.0)) AS excess_sigma
FROM scored
WHERE errors >= 5 AND (errors - usual_per_hour) / sqrt(greatest(usual_per_hour, 1.0)) >= 3.0
