SELECT
    days_since_install,
    count(first_day) AS total_users,
    count(*) FILTER (
        first_day + days_since_install <= (SELECT max(event_date) FROM session_facts)
    ) AS mature_users,
    count(*) FILTER (retained) AS retained_users,
    100 * retained_users / nullif(total_users, 0) AS retention_rate_pct,
    100 * retained_users / nullif(mature_users, 0) AS mature_rate_pct
FROM (SELECT unnest([0, 1, 7, 14, 30]) AS days_since_install)
LEFT JOIN retention_outcomes USING (days_since_install)
GROUP BY days_since_install
