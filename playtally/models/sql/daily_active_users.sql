SELECT
    event_date AS date,
    country_code,
    count(DISTINCT user_id) AS dau,
    count(DISTINCT session_id) AS total_sessions,
    count(DISTINCT user_id) FILTER (had_purchase) AS paid_users,
    round(avg(session_duration_seconds)::DECIMAL(30, 9), 2)::DOUBLE AS avg_session_duration_seconds,
    sum(session_revenue_usd::DECIMAL(18, 6))::DOUBLE AS total_revenue_usd,
    sum(ad_revenue_usd::DECIMAL(18, 6))::DOUBLE AS total_ad_revenue_usd
FROM session_facts
GROUP BY ALL
