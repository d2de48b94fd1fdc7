WITH releases AS (
    SELECT coalesce(app_id, '') AS app_id, coalesce(error_type, '') AS error_type, app_version,
           list_transform(string_split(app_version, '.'), lambda part: CAST(part AS HUGEINT)) AS number,
           count(DISTINCT (session_id, CAST(timezone('UTC', occurred_at) AS DATE))) AS session_days,
           count(*) / count(DISTINCT (session_id, CAST(timezone('UTC', occurred_at) AS DATE))) AS rate
    FROM rollout_errors
    WHERE occurred_at IS NOT NULL AND session_id != ''
      AND regexp_full_match(app_version, '(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*))*')
    GROUP BY ALL
    HAVING session_days >= 5
), compared AS (
    SELECT *, lag(app_version) OVER w AS previous_version, lag(rate) OVER w AS previous_rate
    FROM releases WINDOW w AS (PARTITION BY app_id, error_type ORDER BY number)
)
SELECT app_id, error_type, app_version, previous_version, rate, previous_rate, session_days
FROM compared WHERE rate >= 2 * previous_rate
QUALIFY row_number() OVER (PARTITION BY app_id, error_type ORDER BY number) = 1
