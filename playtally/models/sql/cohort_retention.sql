SELECT
    date_trunc('week', first_day)::TIMESTAMP AS cohort_week,
    days_since_install::BIGINT AS days_since_install,
    count(*) AS cohort_size,
    count(*) FILTER (retained) AS retained_users,
    round((100 * retained_users / cohort_size)::DECIMAL(30, 10), 2)::DOUBLE AS retention_rate_pct
FROM retention_outcomes
GROUP BY 1, 2
HAVING retained_users > 0
