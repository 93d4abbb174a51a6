SELECT
    session_id,
    user_id,
    min(event_timestamp) AS session_start_time,
    max(event_timestamp) AS session_end_time,
    date_sub('second', session_start_time, session_end_time) AS session_duration_seconds,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'level_complete') AS levels_completed,
    coalesce(sum(price_usd) FILTER (event_type = 'purchase_made'), 0) AS session_revenue_usd,
    bool_or(event_type = 'purchase_made') AS had_purchase
FROM stage_events
GROUP BY 1, 2
