SELECT
    user_id, segment_id, ab_test_group, country_code, platform, device_type,
    install_date, acquisition_source, acquisition_campaign_id,
    min(event_date) AS first_seen_date,
    max(event_date) AS last_seen_date,
    count(*) AS total_sessions,
    sum(session_duration_seconds)::BIGINT AS total_time_seconds,
    round(sum(session_revenue_usd::DECIMAL(18, 6)), 2)::DOUBLE AS lifetime_spend_usd,
    bool_or(had_purchase) AS is_payer,
    min((SELECT min(p.event_date) FROM staged_purchases p WHERE p.user_id = s.user_id))
        AS first_purchase_date
FROM session_facts s
LEFT JOIN user_installs USING (user_id)
GROUP BY ALL
