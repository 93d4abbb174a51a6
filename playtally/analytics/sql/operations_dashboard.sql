SELECT
    *,
    paid_users / nullif(dau, 0) AS paid_user_ratio,
    total_sessions / nullif(lag(total_sessions) OVER (ORDER BY date), 0) - 1 AS session_change,
    avg(dau) OVER (ORDER BY date ROWS 6 PRECEDING) AS dau_7d_avg
FROM (
    SELECT
        date,
        count(DISTINCT user_id) AS dau,
        count(DISTINCT session_id) AS total_sessions,
        count(DISTINCT user_id) FILTER (had_purchase) AS paid_users,
        coalesce(sum(session_revenue_usd), 0) AS purchase_revenue_usd,
        coalesce(sum(ad_revenue_usd), 0) AS ad_revenue_usd
    FROM event_calendar
    LEFT JOIN session_facts ON event_date = date
    GROUP BY date
)
