SELECT mart.date, mart.country_code, dau, total_sessions, paid_users, dau_before
FROM daily_active_users mart
LEFT JOIN (
    SELECT date, country_code, count(DISTINCT user_id) AS dau_before
    FROM (
        SELECT min(event_date) AS date, country_code, user_id
        FROM latest_arrivals
        WHERE NOT is_latest
        GROUP BY session_id, user_id, segment_id, ab_test_group, country_code, platform, device_type
    )
    GROUP BY 1, 2
) AS earlier
    ON earlier.date = mart.date AND earlier.country_code IS NOT DISTINCT FROM mart.country_code
