SELECT
    event_date AS date,
    country_code,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase_made') AS paying_users,
    count(*) AS event_count
FROM stage_events
GROUP BY 1, 2
