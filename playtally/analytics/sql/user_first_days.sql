SELECT
    user_id,
    min(event_date) AS first_day,
    min(event_date) FILTER (event_type = 'purchase_made') AS first_purchase_day
FROM stage_events
GROUP BY user_id
