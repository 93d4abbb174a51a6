SELECT
    session_id, user_id, segment_id, ab_test_group, country_code, platform, device_type,
    min(event_date) AS event_date,
    min(event_timestamp) AS session_start_time,
    max(event_timestamp) AS session_end_time,
    date_sub('second', min(event_timestamp), max(event_timestamp)) AS session_duration_seconds,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'level_complete') AS levels_completed,
    count(*) FILTER (event_type = 'purchase_made') AS purchases_in_session,
    coalesce(sum(price_usd::DECIMAL(18, 6)) FILTER (event_type = 'purchase_made'), 0)::DOUBLE
        AS session_revenue_usd,
    coalesce(sum(revenue_usd::DECIMAL(18, 6)) FILTER (event_type = 'ad_watched'), 0)::DOUBLE
        AS ad_revenue_usd,
    count(*) FILTER (event_type = 'ad_watched') AS ads_watched,
    bool_or(event_type = 'purchase_made') AS had_purchase
FROM stage_events
WHERE event_type IN
    ('session_start', 'level_complete', 'purchase_made', 'powerup_used', 'ad_watched')
GROUP BY ALL
