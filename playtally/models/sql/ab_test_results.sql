SELECT
    variant AS ab_test_group,
    count(*) AS total_users,
    count(*) FILTER (converted) AS converted_users,
    round((100 * converted_users / total_users)::DECIMAL(30, 10), 4)::DOUBLE AS conversion_rate_pct,
    round(avg(spend * segments)::DECIMAL(30, 10), 4)::DOUBLE AS avg_revenue_per_user,
    round(sum(spend * segments), 2)::DOUBLE AS total_revenue_usd,
    (SELECT count(*) FROM user_variants WHERE variants > 1) AS leakage_users
FROM user_variants
WHERE variants = 1
GROUP BY variant
