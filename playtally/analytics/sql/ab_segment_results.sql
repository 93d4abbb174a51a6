SELECT
    ab_test_group,
    segment_id,
    count(*) AS users,
    count(*) FILTER (purchases > 0) AS converted_users,
    sum(spend) AS revenue_usd,
    avg(spend) AS mean_spend_usd,
    stddev_samp(spend) / sqrt(users) AS spend_std_error
FROM (
    SELECT
        exposure.user_id, exposure.ab_test_group, exposure.segment_id,
        count(p.event_id) AS purchases,
        coalesce(sum(p.price_usd), 0) AS spend
    FROM (
        SELECT DISTINCT ON (user_id) *
        FROM stage_events
        JOIN user_variants USING (user_id)
        WHERE variants = 1 AND ab_test_group IN ('control', 'treatment')
        ORDER BY user_id, event_timestamp, event_id
    ) AS exposure
    LEFT JOIN staged_purchases p
        ON p.user_id = exposure.user_id AND p.event_timestamp >= exposure.event_timestamp
    GROUP BY ALL
)
GROUP BY 1, 2
