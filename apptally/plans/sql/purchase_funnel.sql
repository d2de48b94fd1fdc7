WITH ev AS (
    SELECT coalesce(app_id, '') AS app_id,
           coalesce(user_id, '') AS user_id,
           coalesce(anonymous_id, '') AS anonymous_id,
           event_name, event_value,
           coalesce(utm_source, '') AS utm_source,
           coalesce(utm_medium, '') AS utm_medium,
           coalesce(utm_campaign, '') AS utm_campaign,
           date_trunc('millisecond', timezone('UTC', event_time)) AS event_time,
           CAST(timezone('UTC', event_time) AS DATE) AS date
    FROM app_events
    WHERE event_time IS NOT NULL
), seen AS (
    SELECT app_id, user_id, min(event_time) AS viewed_at
    FROM ev WHERE user_id != '' AND event_name = 'page_view' GROUP BY ALL
), carted AS (
    SELECT app_id, user_id, min(event_time) AS added_at
    FROM ev JOIN seen USING (app_id, user_id)
    WHERE event_name = 'add_to_cart' AND event_time >= viewed_at GROUP BY ALL
), paid AS (
    SELECT DISTINCT app_id, user_id, true AS bought
    FROM ev JOIN carted USING (app_id, user_id)
    WHERE event_name = 'purchase' AND event_time >= added_at
)
SELECT CAST(viewed_at AS DATE) AS date, app_id,
       count(*) AS viewers, count(added_at) AS added, count(bought) AS bought
FROM seen LEFT JOIN carted USING (app_id, user_id) LEFT JOIN paid USING (app_id, user_id)
GROUP BY ALL
