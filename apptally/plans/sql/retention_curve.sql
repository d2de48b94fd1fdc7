-- Cohorts by first date and app on every later day with activity.
WITH days AS (
    SELECT DISTINCT coalesce(app_id, '') AS app_id, user_id, CAST(timezone('UTC', event_time) AS DATE) AS date
    FROM app_events
    WHERE event_time IS NOT NULL AND user_id <> ''
), firsts AS (
    SELECT app_id, user_id, min(date) AS first_date FROM days GROUP BY ALL
), offsets AS (
    SELECT first_date, app_id, user_id, date - first_date AS day_offset FROM firsts JOIN days USING (app_id, user_id)
), shown AS (
    SELECT first_date, app_id, day_offset, count(*) AS active_users FROM offsets GROUP BY ALL
), sizes AS (
    SELECT first_date, app_id, count(*) AS cohort_size FROM firsts GROUP BY ALL
), backs AS (
    SELECT first_date, app_id, user_id, min(day_offset) AS back_on FROM offsets WHERE day_offset > 0 GROUP BY ALL
), counted AS (
    SELECT first_date, app_id, day_offset, cohort_size, active_users,
           (SELECT count(*) FROM backs b WHERE b.first_date = s.first_date AND b.app_id = s.app_id AND b.back_on <= s.day_offset) AS returned
    FROM shown s JOIN sizes USING (first_date, app_id)
)
SELECT first_date, app_id, CAST(day_offset AS INTEGER) AS day_offset, cohort_size, active_users, returned,
       round_even(CAST(returned AS DOUBLE) / cohort_size * 100 * 100, 0) / 100 AS return_rate
FROM counted
