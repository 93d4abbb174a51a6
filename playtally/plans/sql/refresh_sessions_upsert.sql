SELECT
    session_id,
    user_id,
    min(event_date) AS event_date,
    min(event_timestamp) AS session_start_time,
    max(event_timestamp) AS session_end_time,
    count(*) AS total_events,
    coalesce(sum(price_usd) FILTER (event_type = 'purchase_made'), 0) AS session_revenue_usd,
    CASE WHEN bool_and(is_latest) THEN 'inserted'
         WHEN bool_or(is_latest) THEN 'updated'
         ELSE 'unchanged' END AS change_kind
FROM latest_arrivals
GROUP BY 1, 2
