WITH raw AS (
    SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS d, coalesce(app_id, '') AS a
    FROM app_events WHERE event_time IS NOT NULL
), whole AS (
    SELECT *, count(*) AS copies FROM raw GROUP BY ALL
), by_id AS (
    SELECT d, a, event_id, sum(copies) AS n, count(*) AS distinct_rows FROM whole GROUP BY d, a, event_id
), per_day AS (
    SELECT d AS date, a AS app_id,
           CAST(sum(n) AS BIGINT) AS events,
           CAST(coalesce(sum(n) FILTER (WHERE event_id IS NOT NULL), 0) AS BIGINT) AS with_id,
           CAST(count(*) FILTER (WHERE event_id IS NOT NULL) AS BIGINT) AS distinct_ids,
           CAST(count(*) FILTER (WHERE event_id IS NOT NULL AND n > 1) AS BIGINT) AS repeated_ids,
           CAST(sum(n - distinct_rows) AS BIGINT) AS exact_copies
    FROM by_id GROUP BY d, a
)
SELECT date, app_id, events, with_id, distinct_ids, repeated_ids, with_id - distinct_ids AS extra_copies, exact_copies
FROM per_day
