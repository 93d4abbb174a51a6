SELECT
    entry.acquisition_source,
    entry.acquisition_campaign_id,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (e.event_date = entry.event_date + 1) AS day1_users,
    count(DISTINCT user_id) FILTER (e.event_date = entry.event_date + 7) AS day7_users,
    count(DISTINCT user_id) FILTER (e.event_type = 'purchase_made') AS payers,
    coalesce(sum(e.price_usd) FILTER (e.event_type = 'purchase_made'), 0) AS revenue_usd,
    coalesce(sum(e.price_usd) FILTER (e.event_type = 'purchase_made'), 0) / users
        AS revenue_per_user
FROM (
    SELECT DISTINCT ON (user_id) *
    FROM stage_events
    WHERE event_type = 'session_start'
    ORDER BY user_id, event_timestamp, event_id
) AS entry
JOIN stage_events e USING (user_id)
GROUP BY 1, 2
