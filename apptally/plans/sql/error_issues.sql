-- Errors whose messages differ only in numbers, ranked in each app by the users they affect.
WITH issues AS (
    SELECT coalesce(app_id, '') AS app_id, coalesce(error_type, '') AS error_type,
           regexp_replace(coalesce(error_message, ''), '[0-9]+', '#', 'g') AS pattern,
           count(*) AS errors, count(DISTINCT nullif(user_id, '')) AS users, count(DISTINCT nullif(session_id, '')) AS sessions,
           min(date_trunc('millisecond', timezone('UTC', occurred_at))) AS first_at,
           max(date_trunc('millisecond', timezone('UTC', occurred_at))) AS last_at
    FROM app_errors WHERE occurred_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT 1 + count(*) FROM issues o WHERE o.app_id = i.app_id AND (o.users > i.users OR o.users = i.users AND o.errors > i.errors)) AS position
FROM issues i
